"""Every report on the small order book, against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ordercraft.plans import jobs, reports


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_dict(df):
    return {r[0]: (r[1] if len(r) == 2 else tuple(r[1:])) for r in df.collect()}


@pytest.fixture(scope="module")
def run(spark, fixture_dir):
    def call(name):
        module = reports if hasattr(reports, name) else jobs
        return getattr(module, name)(spark, fixture_dir)
    return call


def test_order_metrics(run):
    assert rows(run("item_count")) == [(8,)]
    assert rows(run("customer_count")) == [(3,)]
    assert as_dict(run("order_count")) == {201: 2, 202: 1, 203: 2}
    assert rows(run("order_count_total")) == [(5,)]
    assert as_dict(run("deliveries_by_courier")) == {1: 2, 2: 2}
    assert rows(run("delivered_by_product")) == [("Meat", 3), ("Plain", 1), ("Veg", 3)]
    assert rows(run("customer_product_mix")) == [(201, "Meat", 2), (201, "Veg", 1), (202, "Meat", 1),
                                                 (202, "Veg", 2), (203, "Plain", 1)]
    assert rows(run("largest_orders")) == [(2, 202, 3, 1)]
    assert rows(run("change_split")) == [(201, 1, 2), (202, 2, 1), (203, 0, 1)]
    assert rows(run("change_split_raw_flags")) == [(201, 1, 3), (202, 2, 1), (203, 0, 1)]
    assert rows(run("both_changes")) == [(201, 0), (202, 1), (203, 0)]
    assert rows(run("both_changes_total")) == [(1,)]
    assert as_dict(run("volume_by_hour")) == {10: 3, 12: 1, 18: 1, 23: 3}
    assert as_dict(run("volume_by_weekday")) == {"Monday": 5, "Wednesday": 1, "Saturday": 1, "Sunday": 1}
    assert as_dict(run("volume_by_weekday_shifted")) == {"Wednesday": 5, "Friday": 1, "Monday": 1, "Tuesday": 1}
    assert as_dict(run("volume_by_weekday_orders")) == {"Monday": 2, "Wednesday": 1, "Saturday": 1, "Sunday": 1}


def test_delivery_performance(run):
    assert as_dict(run("signups_by_week")) == {1: 1, 2: 2, 3: 1}
    assert as_dict(run("signups_by_week_anchored")) == {1: 3, 2: 1}
    assert as_dict(run("pickup_lead_by_courier")) == {1: 49, 2: 17}
    assert as_dict(run("pickup_lead_by_courier_per_order")) == {1: 42, 2: 17}
    assert as_dict(run("pickup_lead_by_courier_exact")) == {1: 49.0, 2: 17.5}
    assert as_dict(run("prep_time_by_order_size")) == {1: 17, 2: 10, 3: 75}
    assert as_dict(run("distance_by_customer")) == {201: 14.67, 202: 7.5, 203: 5.0}
    assert as_dict(run("distance_by_customer_per_order")) == {201: 16.0, 202: 7.5, 203: 5.0}
    assert rows(run("duration_range")) == [(91,)]
    assert rows(run("duration_range_text")) == [(-91,)]
    assert sorted(rows(run("trip_speed"))) == [(1, 1, 12.0, 0, 24.0), (2, 1, 7.5, 0, 50.0), (3, 2, 20.0, 1, 12.0),
                                               (4, 2, 5.0, 0, 20.0)]
    assert as_dict(run("success_rate")) == {1: 100, 2: 66}
    assert as_dict(run("cancellations_by_reason")) == {None: 4, "cancelled": 1}


def test_recipes_and_labels(run):
    assert as_dict(run("standard_components")) == {
        "Meat": "Bacon,Beef,Cheese,Salami", "Veg": "Cheese,Mushroom,Peppers", "Plain": "Cheese"}
    assert as_dict(run("extra_frequency")) == {"Bacon": 2, "Cheese": 1, "Mushroom": 1}
    assert rows(run("exclusion_frequency")) == [("Cheese", 3), ("Beef", 1)]
    assert rows(run("top_extra")) == [("Bacon", 2)]
    assert rows(run("top_exclusion")) == [("Cheese", 3)]
    labels = [r.label for r in run("line_labels").orderBy("record_id").collect()]
    assert labels == ["Meat", "Meat", "Meat - Exclusion Beef, Cheese - Extra Bacon,Mushroom", "Veg - Exclusion Cheese",
                      "Veg", "Veg - Extra Bacon", "Plain", "Meat - Exclusion Cheese - Extra Cheese"]
    menu = [r.label for r in run("line_labels_menu").orderBy("record_id").collect()]
    assert menu[2] == "Meat - Exclude Beef, Cheese - Extra Bacon, Mushroom"
    parts = [r.components for r in run("line_components").orderBy("record_id").collect()]
    assert parts == ["Meat:Bacon, Beef, Cheese, Salami", "Meat:Bacon, Beef, Cheese, Salami", "Meat:2xBacon, Salami",
                     "Veg:Mushroom, Peppers", "Veg:Cheese, Mushroom, Peppers", "Veg:Cheese, Mushroom, Peppers",
                     "Plain:Cheese", "Meat:Bacon, Beef, Salami"]
    assert run("line_components_menu").orderBy("record_id").first().components == "Meat: Bacon, Beef, Cheese, Salami"
    assert rows(run("component_usage")) == [("Cheese", 7), ("Bacon", 5), ("Salami", 4), ("Beef", 3),
                                            ("Mushroom", 3), ("Peppers", 3)]
    assert as_dict(run("component_usage_net")) == {"Bacon": 6, "Cheese": 6, "Mushroom": 4, "Salami": 4, "Beef": 3,
                                                   "Peppers": 3}
    # Order 6 was cancelled, so its line adds nothing.
    assert as_dict(run("component_usage_delivered")) == {"Cheese": 5, "Bacon": 4, "Salami": 3, "Beef": 2,
                                                         "Mushroom": 3, "Peppers": 3}


def test_money_and_ratings(run):
    assert sorted(rows(run("revenue"))) == [(1, "Meat", Decimal("36.00")), (2, "Veg", Decimal("30.00")),
                                            (3, "Plain", None)]
    assert rows(run("revenue_total")) == [(Decimal("66.00"),)]
    assert rows(run("revenue_with_extras")) == [(Decimal("70.00"),)]
    assert rows(run("revenue_with_extras_delivered")) == [(Decimal("69.00"),)]
    assert rows(run("net_revenue")) == [(52.65,)]
    report = sorted((r.customer_id, r.order_id, r.courier_id, r.rating, r.lead_min, r.duration_min, r.speed_kmh,
                     r.n_items) for r in run("delivery_report").collect())
    assert report == [(201, 1, 1, 5, 10, 30, 24.0, 2), (201, 3, 2, 4, 15, 100, 12.0, 1),
                      (202, 2, 1, 2, 75, 9, 50.0, 3)]
    leads = sorted((r.order_id, r.lead_min) for r in run("delivery_report_minute_field").collect())
    assert leads == [(1, 9), (2, 15), (3, 15)]
    assert run("append_ratings").count() == 3
    assert all(r.is_valid for r in run("append_ratings_validated").collect())
    profit = {r.order_id: (r.n_items, r.revenue, r.profit) for r in run("order_profit").collect()}
    assert profit[2] == (3, Decimal("32.00"), Decimal("29.75000"))


def test_retention(run):
    import datetime as dt
    assert rows(run("customer_retention_30d")) == [(dt.date(2021, 1, 1), 3, 2, 2 / 3)]


def test_profiles_and_daily_reports(run):
    import datetime as dt
    day, none = dt.date, None
    scores = {r.courier_id: tuple(r)[2:] for r in run("courier_scorecard").collect()}
    # Courier 1: 12 km in 30 and 7.5 km in 9 minutes; courier 2: 20 km in 100 and 5 km in 15, one of three cancelled.
    assert scores == {1: (2, 100, 37.0, 3.5, Decimal("5.85000")), 2: (2, 66, 16.0, 4.0, Decimal("7.50000")),
                      3: (0, none, none, none, Decimal("0.00000")), 4: (0, none, none, none, Decimal("0.00000"))}
    assert sorted(rows(run("courier_weekly_pay"))) == [(1, day(2021, 1, 4), 2, Decimal("5.85000")),
                                                       (2, day(2021, 1, 4), 2, Decimal("7.50000"))]
    assert sorted(rows(run("product_daily_sales"))) == [
        (day(2021, 1, 4), 1, 3, Decimal("36.00")), (day(2021, 1, 4), 2, 2, Decimal("20.00")),
        (day(2021, 1, 6), 2, 1, Decimal("10.00")), (day(2021, 1, 9), 3, 1, none)]
    assert rows(run("product_pair_counts")) == [(1, 2, 1)]
    assert sorted(rows(run("order_funnel"))) == [
        (day(2021, 1, 4), 2, 2, 2, 0, 2), (day(2021, 1, 6), 1, 1, 1, 0, 1), (day(2021, 1, 9), 1, 1, 1, 0, 0),
        (day(2021, 1, 10), 1, 1, 0, 1, 0)]


def test_copies_of_reports_count_once_but_other_spellings_do_not(spark):
    from ordercraft.operators import delivery
    from ordercraft.sources.schemas import TRIPS
    # Made-up reports of one trip: two exact copies, and one that spells the distance differently.
    report = (1, 7, "2021-01-04 10:10:00", "12km", "30", "\t")
    trips = spark.createDataFrame([report, report, (*report[:3], "12 km", *report[4:]), (2, 7, None, None, None, " Late\n")], TRIPS)
    assert as_dict(delivery.cancellations_by_reason(trips)) == {None: 2, "late": 1}
    assert as_dict(delivery.success_rate(trips)) == {7: 66}


def test_demand_forecast(spark):
    import datetime as dt
    from ordercraft.operators.recipes import demand_forecast
    # Made-up demand: 7 on one Monday and 9 on the next; a component first seen later has no forecast.
    demand = spark.createDataFrame([(dt.date(2021, 1, 4), "Cheese", 7), (dt.date(2021, 1, 11), "Cheese", 9),
                                    (dt.date(2021, 1, 18), "Cheese", 5), (dt.date(2021, 1, 18), "Leek", 1)],
                                   "order_date date, component_name string, quantity bigint")
    got = sorted(rows(demand_forecast(demand, "2021-01-18", "2021-01-19", weeks=2)))
    assert got == [(dt.date(2021, 1, 18), "Cheese", 5, 8.0), (dt.date(2021, 1, 19), "Cheese", 0, 0.0)]


def test_margins_and_lateness(run):
    import datetime as dt
    assert sorted(rows(run("menu_margin"))) == [
        (1, "Meat", 3, Decimal("36.00"), Decimal("2.40"), Decimal("33.60")),
        (2, "Veg", 3, Decimal("30.00"), Decimal("0.90"), Decimal("29.10")), (3, "Plain", 1, None, Decimal("0.20"), None)]
    # Order 1 took 10 + 30 of 40 minutes, order 2 took 75 + 9 of 80.
    january = dt.date(2021, 1, 1)
    assert sorted(rows(run("late_delivery_rate"))) == [(201, january, 1, 0, 0.0), (202, january, 1, 1, 1.0)]


def test_profit_and_loss_and_broken_references(run):
    [month] = rows(run("monthly_profit_and_loss"))
    assert str(month[0]) == "2021-01-01"
    assert month[1:] == tuple(map(Decimal, ("66.00", "4.00", "3.50", "13.35", "53.15")))
    links = {r[:3]: r[3:] for r in rows(run("broken_references"))}
    assert len(links) == 13
    assert links["order_lines", "product_id", "prices"] == (8, 1, 1)
    assert {link for link, (_, broken, _) in links.items() if broken} == {("order_lines", "product_id", "prices")}
    assert links["recipes", "components", "components"] == (8, 0, 0)
