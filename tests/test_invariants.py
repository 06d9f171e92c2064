"""Properties that must hold between reports, and line ids that survive repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordercraft.operators import prepare
from ordercraft.plans import reports
from ordercraft.sources import Tables
from ordercraft.sources.schemas import ORDER_LINES


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_volumes_sum_to_item_count(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    items = reports.item_count(spark, folder).first()[0]
    assert total(reports.volume_by_hour(spark, folder), "n_items") == items
    assert total(reports.volume_by_weekday(spark, folder), "volume") == items
    assert total(reports.volume_by_weekday_shifted(spark, folder), "volume") == items
    grid = reports.weekday_hour_volume(spark, folder)
    by_day = {r[0]: r[1] for r in grid.groupBy("day_of_week").agg(F.sum("n_items")).collect()}
    assert by_day == {r[0]: r[1] for r in reports.volume_by_weekday(spark, folder).collect()}


def test_delivered_splits_agree(spark, data_dir):
    folder = f"{data_dir}/odd"
    delivered = total(reports.delivered_by_product(spark, folder), "n_items")
    split = reports.change_split(spark, folder)
    assert total(reports.customer_product_mix(spark, folder), "n_items") == delivered
    assert total(split, "n_changed") + total(split, "n_unchanged") >= delivered
    assert total(reports.both_changes(spark, folder), "n_both") == reports.both_changes_total(spark, folder).first()[0]
    revenue = reports.revenue(spark, folder).agg(F.sum("revenue")).first()[0]
    assert reports.revenue_total(spark, folder).first()[0] == revenue


def test_record_ids_do_not_depend_on_partitioning_or_settings(spark, data_dir):
    lines = Tables(spark, f"{data_dir}/odd").order_lines
    n = lines.count()
    cols = ["record_id", "order_id", "product_id", "exclusions", "extras", "customer_id", "order_time"]
    first = prepare.with_record_id(lines).select(*cols).toPandas().sort_values("record_id", ignore_index=True)
    assert first.record_id.tolist() == list(range(1, n + 1))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = prepare.with_record_id(lines.repartition(11, "customer_id")).select(*cols).toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first.equals(second.sort_values("record_id", ignore_index=True))


def test_record_ids_of_spread_out_and_repeated_orders(spark, monkeypatch):
    monkeypatch.setattr(prepare, "COPIES_AT_ONCE", 3)
    # Made-up lines: ids far apart, negative or missing, and ten copies of one line.
    ids = [5, None, -1, 2**62, -(2**62), 2**21, 2**21 - 1, 2**42] + [7] * 10
    rows = [(i, 1, p, None, "", None) for i in ids for p in (2, 1)]
    lines = spark.createDataFrame(rows, ORDER_LINES)
    got = [(r.record_id, r.order_id, r.product_id) for r in prepare.with_record_id(lines).orderBy("record_id").collect()]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    assert got == [(at, r[0], r[2]) for at, r in enumerate(ordered, 1)]


def test_record_ids_where_some_neighbouring_orders_have_very_many_lines(spark, monkeypatch):
    monkeypatch.setattr(prepare, "MANY_LINES", 20)
    # Made-up lines: two crowded stretches of orders, one of them of lines without an order, between others.
    rows = [(i, 1, p, None, "", None) for i in [3, 1 << 20, 2 << 20] + [None, (1 << 20) + 5] * 9 for p in (3, 2, 1)]
    got = [(r.record_id, r.order_id, r.product_id) for r in prepare.with_record_id(
        spark.createDataFrame(rows, ORDER_LINES)).orderBy("record_id").collect()]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    assert got == [(at, r[0], r[2]) for at, r in enumerate(ordered, 1)]
