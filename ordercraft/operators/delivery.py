"""Delivery performance: sign-ups, pickup lead, distances, durations, speeds and success."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.numeric import mean_km_2, speed_kmh, thousandths
from ordercraft.functions.text import trimmed
from ordercraft.functions.timecols import lead_minutes, minute_index, monday_on_or_before, sunday_week_of_year, weeks_from
from ordercraft.operators.prepare import clean_trips, delivered_line_groups, delivered_trip_rows, trip_reports


def _truncated_mean(sum_col: str, count_col: str) -> F.Column:
    """Integer mean truncated toward zero; NULL when nothing was counted."""
    return F.expr(f"CASE WHEN {count_col} > 0 THEN {sum_col} div {count_col} END")


def signups_by_week(couriers: DataFrame, anchor: str | None = None) -> DataFrame:
    """``week, n_couriers``: Sunday-based week of the year (years merge), or one-week
    periods counted from ``anchor`` when given."""
    d = F.col("registration_date")
    week = sunday_week_of_year(d) if anchor is None else weeks_from(d, anchor)
    return couriers.groupBy(week.alias("week")).agg(F.count(F.lit(1)).alias("n_couriers"))


def _lead_groups(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered lines per ``order_id, order_time, courier_id, pickup_time`` with count ``n``."""
    return delivered_line_groups(lines, trips, ["order_time"], ["courier_id", "pickup_time"])


def pickup_lead_by_courier(lines: DataFrame, trips: DataFrame, unit: str = "item", exact: bool = False) -> DataFrame:
    """``courier_id, avg_minutes``: mean minutes from order to pickup.

    ``unit='item'`` weighs each delivered line once (big orders weigh more);
    ``unit='order'`` weighs each distinct order, courier and time pair once. The
    mean is truncated toward zero unless ``exact``.
    """
    groups = _lead_groups(lines, trips)
    if unit == "order":
        groups = groups.select("order_id", "courier_id", "order_time", "pickup_time").distinct() \
            .withColumn("n", F.lit(1).cast("long"))
    lead = lead_minutes("order_time", "pickup_time")
    per_courier = groups.groupBy("courier_id").agg(
        F.sum(lead * F.col("n")).alias("_s"), F.sum(F.when(lead.isNotNull(), F.col("n"))).alias("_c"))
    avg = (F.col("_s") / F.col("_c")).cast("double") if exact else _truncated_mean("_s", "_c")
    return per_courier.select("courier_id", avg.alias("avg_minutes"))


def prep_time_by_order_size(lines: DataFrame, trips: DataFrame, unit: str = "merge", exact: bool = False) -> DataFrame:
    """``n_items, avg_minutes``: mean lead per order size, truncated unless ``exact``.

    Lines are grouped by courier and both times, so orders sharing them merge;
    ``unit='order'`` adds the order id to the group.
    """
    keys = ["courier_id", "order_time", "pickup_time"] + (["order_id"] if unit == "order" else [])
    sized = _lead_groups(lines, trips).groupBy(*keys).agg(F.sum("n").cast("long").alias("n_items"))
    lead = lead_minutes("order_time", "pickup_time")
    return (sized.groupBy("n_items")
            .agg(F.sum(lead).alias("_s"), F.count(lead).alias("_c"))
            .select("n_items", ((F.col("_s") / F.col("_c")).cast("double") if exact
                                else _truncated_mean("_s", "_c")).alias("avg_minutes")))


def distance_by_customer(lines: DataFrame, trips: DataFrame, unit: str = "item") -> DataFrame:
    """``customer_id, avg_km``: exact mean delivered distance, rounded half up to 2 places.

    ``unit='item'`` weighs each delivered line; ``unit='order'`` each distinct
    customer, order and distance once.
    """
    groups = delivered_line_groups(lines, trips, ["customer_id"], ["distance_km"])
    if unit == "order":
        groups = groups.select("customer_id", "order_id", "distance_km").distinct() \
            .withColumn("n", F.lit(1).cast("long"))
    per_customer = groups.groupBy("customer_id").agg(
        F.sum(thousandths(F.col("distance_km")).cast("decimal(38,0)") * F.col("n")).alias("_s"),
        F.sum("n").alias("_c"))
    return per_customer.select("customer_id", mean_km_2(F.col("_s"), F.col("_c")).alias("avg_km"))


def duration_range(trips: DataFrame, compare: str = "number") -> DataFrame:
    """``range_min``: longest minus shortest delivered duration.

    ``compare='text'`` picks the extremes by comparing the durations as text
    (so '9' beats '100') before subtracting them as numbers.
    """
    d = F.col("duration_min")
    rows = delivered_trip_rows(trips)
    if compare == "text":
        t = d.cast("string")
        return rows.agg((F.max(t).cast("int") - F.min(t).cast("int")).alias("range_min"))
    return rows.agg((F.max(d) - F.min(d)).cast("int").alias("range_min"))


def trip_speed(trips: DataFrame, exact: bool = False) -> DataFrame:
    """Per distinct delivered trip: distance, whole hours driven (fractional hours with
    ``exact``) and km/h to 2 places."""
    rows = delivered_trip_rows(trips).select("order_id", "courier_id", "distance_km", "duration_min").distinct()
    return rows.select(
        "order_id", "courier_id",
        F.col("distance_km").cast("double").alias("distance_km"),
        ((F.col("duration_min") / 60.0) if exact else F.expr("duration_min div 60").cast("int")).alias("duration_hr"),
        speed_kmh(F.col("distance_km"), F.col("duration_min")).alias("speed_kmh"))


def success_rate(trips: DataFrame, exact: bool = False) -> DataFrame:
    """``courier_id, success_pct``: 100 x trips with a known non-zero duration / all trips,
    exact copies of a report once."""
    rows = trip_reports(trips)
    ok = F.col("duration_min").isNotNull() & (F.col("duration_min") != 0)
    per_courier = rows.groupBy("courier_id").agg(F.count_if(ok).alias("_ok"), F.count(F.lit(1)).alias("_all"))
    pct = (F.col("_ok") * 100.0 / F.col("_all")) if exact else F.expr("(_ok * 100) div _all")
    return per_courier.select("courier_id", pct.alias("success_pct"))


def courier_weekly_pay(trips: DataFrame, rate: str = "0.30") -> DataFrame:
    """``courier_id, week_start, n_trips, pay``: distance pay per courier per Monday-based week."""
    rows = delivered_trip_rows(trips)
    return (rows.groupBy("courier_id", monday_on_or_before(F.col("pickup_time").cast("date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("distance_km").alias("_km"))
            .select("courier_id", "week_start", "n_trips",
                    (F.lit(rate).cast("decimal(3,2)") * F.col("_km")).cast("decimal(22,5)").alias("pay")))


def cancellations_by_reason(trips: DataFrame) -> DataFrame:
    """``reason, n_trips``: trips (exact copies of a report once) per trimmed, lower-cased
    cancellation reason; uncancelled trips form the NULL group."""
    rows = trip_reports(trips)
    return rows.groupBy(F.lower(trimmed(F.col("cancellation"))).alias("reason")).agg(F.count(F.lit(1)).alias("n_trips"))


def late_delivery_rate(lines: DataFrame, trips: DataFrame, quotes: DataFrame) -> DataFrame:
    """``customer_id, order_month, n_orders, n_late, late_share``: delivered orders that took longer than promised.

    An order takes the minutes from its earliest order time to the pickup plus the
    drive; of several trips the quickest counts. Lines and trips are reduced to one row per order first.
    """
    ordered = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min("order_time").alias("_time")) \
        .where("_time is not null")
    arrived = delivered_trip_rows(trips).groupBy("order_id").agg(
        F.min(minute_index("pickup_time") + F.col("duration_min")).alias("_arrival"))
    orders = ordered.join(arrived, "order_id").join(quotes.where("promised_min is not null"), "order_id")
    late = F.col("_arrival") - minute_index("_time") > F.col("promised_min")
    return (orders.groupBy("customer_id", F.trunc(F.col("_time").cast("date"), "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(late).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_orders")))


def order_progress(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per arrived line or trip, in the columns of ``ORDER_PROGRESS``; `combine_progress` sums them up."""
    cleaned = clean_trips(trips)
    return lines.select("order_id", F.col("order_time").alias("first_time"), F.col("order_time").alias("last_time"),
                        F.lit(None).cast("timestamp_ntz").alias("pickup_time"), F.lit(False).alias("cancelled")).unionByName(
        cleaned.select("order_id", F.lit(None).cast("timestamp_ntz").alias("first_time"),
                       F.lit(None).cast("timestamp_ntz").alias("last_time"), "pickup_time",
                       F.col("cancellation").isNotNull().alias("cancelled")))


def combine_progress(progress: DataFrame) -> DataFrame:
    """One row per order. The order of rows and repeated ones change nothing, so any two results can be combined again."""
    return progress.groupBy("order_id").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.min("pickup_time").alias("pickup_time"), F.max("cancelled").alias("cancelled"))


def overdue_orders(progress: DataFrame, quotes: DataFrame) -> DataFrame:
    """``order_id, due_time, pickup_time``: orders not picked up by the time promised for their delivery.

    An order is due ``promised_min`` minutes after its first order time, and the time is that of the latest
    order. Orders picked up late stay listed; cancelled ones are not.
    """
    now = progress.agg(F.max("last_time").alias("_now"))
    due = F.col("first_time") + F.make_dt_interval(mins=F.col("promised_min"))
    return (progress.where("first_time is not null and not cancelled")
            .join(quotes.where("promised_min is not null").select("order_id", "promised_min"), "order_id")
            .withColumn("due_time", due).join(F.broadcast(now), F.col("due_time") <= F.col("_now"))
            .where("pickup_time is null or pickup_time > due_time").select("order_id", "due_time", "pickup_time"))
