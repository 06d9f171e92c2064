"""Privacy clean-up, product suggestions and segments on small made-up tables and on the given ones."""

from __future__ import annotations

from collections import Counter

from ordercraft.operators.customers import named_rows_per_order, product_recommendations, without_inactive_customers
from ordercraft.operators.models import customer_segments
from ordercraft.plans import jobs, learned
from ordercraft.sources import Tables
from ordercraft.sources.schemas import SCHEMAS
from tests.conftest import ts

# Made-up customers: 1 stopped in 2021, 2 goes on, 3 has no order time, and one line names nobody.
LINES = [(1, 1, 7, "", "", ts("2021-05-01 10:00:00")), (1, 1, 7, "", "", ts("2021-05-01 10:00:00")),
         (2, 2, 7, "", "", ts("2021-05-01 10:00:00")), (3, 2, 8, "", "", ts("2022-01-01 00:00:00")),
         (4, 3, 7, "", "", None), (5, None, 9, "", "", ts("2021-01-01 00:00:00"))]
RATINGS = [(1, 5, "ring at the blue door", ts("2021-05-02 00:00:00"))] * 2 + [
    (1, 4, None, ts("2023-01-01 00:00:00")), (2, 3, "", ts("2021-05-02 00:00:00")), (9, 1, "cold", ts("2021-05-02 00:00:00"))]


def test_only_personal_data_of_inactive_customers_goes(spark):
    lines, ratings = (spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in ((LINES, "order_lines"), (RATINGS, "ratings")))
    cleared = without_inactive_customers(lines, ratings, "2022-01-01")
    rows = [Counter(map(tuple, df.collect())) for df in cleared]
    assert rows[0] == Counter((o, None if c == 1 else c, *rest) for o, c, *rest in LINES)
    assert rows[1] == Counter((o, n, None if o == 1 else review, at) for o, n, review, at in RATINGS)
    assert [Counter(map(tuple, df.collect())) for df in without_inactive_customers(*cleared, "2022-01-01")] == rows
    assert {tuple(r) for r in named_rows_per_order(*cleared).collect()} == {
        (1, 2, 0, 3, 0), (2, 1, 1, 1, 1), (3, 1, 1, 0, 0), (4, 1, 1, 0, 0), (5, 1, 0, 0, 0), (9, 0, 0, 1, 1)}


def test_a_second_run_stores_cleared_tables_again(spark, fixture_dir):
    for _ in range(2):
        jobs.erase_inactive_customers(spark, fixture_dir)
        assert spark.table("cleared_lines").where("customer_id is not null").count() == 0
        assert spark.table("cleared_ratings").where("review is not null").count() == 0
        assert (spark.table("cleared_lines").count(), spark.table("cleared_ratings").count()) == (8, 3)


def test_suggestions_are_the_best_sellers_a_customer_does_not_know(spark, data_dir):
    folder = f"{data_dir}/odd"
    t = Tables(spark, folder)
    lines = [(r.customer_id, r.product_id) for r in t.order_lines.collect() if r.order_time and r.order_time < ts("2023-10-01")]
    sold, menu = Counter(p for _, p in lines), {r.product_id for r in t.products.collect()}
    ranking, known = sorted(menu, key=lambda p: (-sold[p], p)), {}
    for customer, product in lines:
        known.setdefault(customer, set()).add(product)
    want = {(c, p) for c, own in known.items() if c is not None for p in [p for p in ranking if p not in own][:5]}
    got = [tuple(r) for r in learned.product_recommendations(spark, folder).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_who_knows_the_menu_gets_no_suggestion(spark):
    lines, menu = spark.createDataFrame(LINES, SCHEMAS["order_lines"]), [(7, "a"), (8, "b")]
    found = product_recommendations(lines, spark.createDataFrame(menu, SCHEMAS["products"]))
    assert {tuple(r) for r in found.collect()} == {(1, 8)}
    assert product_recommendations(lines, spark.createDataFrame([], SCHEMAS["products"])).count() == 0


def test_segments_do_not_depend_on_the_first_limit_of_iterations(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    found = [{r.customer_id: r.segment for r in customer_segments(t.order_lines, t.trips, t.prices, iterations=n).collect()}
             for n in (1, 50)]
    assert found[0] == found[1] and len(set(found[0].values())) == 4
