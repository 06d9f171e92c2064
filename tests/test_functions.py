"""Column functions: list and trip text parsing, calendar arithmetic and exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordercraft.functions import text
from ordercraft.functions.text import (
    clean_cancellation, id_list, parse_distance_km, parse_duration_min, parse_pickup,
)
from ordercraft.functions.timecols import lead_minutes, minute_field, sunday_week_of_year, weekday_name


def values(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("t"))).collect()]


def test_id_lists(spark):
    texts = ["2, 3", "1,,x,1", " 3 ,  ", None, "", " ", "null", "NULL", "seven", "12;14", "+4,-5",
             "99999999999, 7", "999", "1 , 1 , 1", "3.0"]
    assert values(spark, texts, id_list) == [[2, 3], [1, 1], [3], [], [], [], [], [], [], [], [4, -5], [7], [999],
                                             [1, 1, 1], []]


def test_distance(spark):
    texts = ["12km", "7.5 km", "20", "3.1KM", "4 Km", "2.5 miles", "null", "", None, "-3", "1 2 km", "0.8km ", "km"]
    expected = [Decimal("12"), Decimal("7.5"), Decimal("20"), Decimal("3.1"), Decimal("4"), None, None, None, None,
                None, Decimal("12"), Decimal("0.8"), None]
    assert values(spark, texts, parse_distance_km) == expected


def test_duration(spark):
    texts = ["30 minutes", "9mins", "15 minute", "25", "12min", "25 Minutes", "min", "null", None, "0", "7.5"]
    assert values(spark, texts, parse_duration_min) == [30, 9, 15, 25, None, 25, None, None, None, 0, None]


def test_pickup_and_cancellation(spark):
    texts = ["2021-01-04 10:10:00", "2021-02-30 10:00:00", "2021-1-5 10:00:00", "null", "", None,
             "2021-01-04T10:10:00", "2021-01-04 10:10:00\n"]
    assert values(spark, texts, parse_pickup) == [dt.datetime(2021, 1, 4, 10, 10), *[None] * 7]
    reasons = ["Customer Cancellation", " ", "", "NULL", None, "customer cancellation "]
    assert values(spark, reasons, clean_cancellation) == ["Customer Cancellation", None, None, None, None,
                                                          "customer cancellation "]


def test_sunday_weeks_for_every_day(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2000-01-01', DATE'2030-12-31')) AS d")
    got = {r.d: r.w for r in df.select("d", sunday_week_of_year("d").alias("w"), ).collect()}
    for day, week in got.items():
        jan1 = dt.date(day.year, 1, 1)
        sunday_based = (jan1.isoweekday() % 7) + 1
        assert week == (day.timetuple().tm_yday + sunday_based - 2) // 7 + 1
    assert got[dt.date(2021, 1, 1)] == 1


def test_minutes_ignore_the_session_zone(spark):
    pairs = [("2021-03-14 01:50:00", "2021-03-14 02:30:00"), ("2021-01-04 10:00:59", "2021-01-04 10:01:00"),
             ("2021-01-04 23:50:00", "2021-01-05 01:05:00"), ("2021-01-04 10:20:00", "2021-01-04 10:15:00")]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in pairs],
                               "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [tuple(r) for r in df.select(lead_minutes("a", "b"), minute_field("a", "b"),
                                           weekday_name(F.col("a").cast("date"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(40, 40, "Sunday"), (1, 0, "Monday"), (75, 15, "Monday"), (-5, 55, "Monday")]


def test_white_space_of_any_kind_counts_as_blank(spark):
    rows = spark.createDataFrame([("\t",), ("null\t",), (" \n",), ("Late\t",), (None,)], "t string")
    got = [tuple(r) for r in rows.select(text.clean_cancellation("t"), text.is_null_text("t")).collect()]
    assert got == [(None, False), (None, True), (None, False), ("Late\t", False), (None, False)]
    tokens = spark.createDataFrame([("1,\t2",), ("1, x",)], "t string")
    assert [r[0] for r in tokens.select(text.has_bad_id_token("t")).collect()] == [False, True]
