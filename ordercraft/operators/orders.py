"""Order metrics: volumes, customers, delivered items, changes and timing of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.timecols import weekday_name
from ordercraft.operators.prepare import delivered_line_groups, delivered_trip_rows, list_column, rows_at_max


def _one(c: str = "n") -> F.Column:
    return F.count(F.lit(1)).alias(c)


def item_count(lines: DataFrame) -> DataFrame:
    """``n_items``: every line, cancelled and undelivered orders included."""
    return lines.agg(_one("n_items"))


def customer_count(lines: DataFrame) -> DataFrame:
    """``n_customers``: distinct non-NULL customers."""
    return lines.agg(F.count_distinct("customer_id").alias("n_customers"))


def order_count(lines: DataFrame, by: str | None = "customer_id") -> DataFrame:
    """Distinct orders per ``by`` (NULL a group), or in total when ``by`` is None."""
    agg = F.count_distinct("order_id").alias("n_orders")
    return lines.agg(agg) if by is None else lines.groupBy(by).agg(agg)


def deliveries_by_courier(trips: DataFrame) -> DataFrame:
    """``courier_id, n_orders``: distinct delivered orders per courier."""
    return delivered_trip_rows(trips).groupBy("courier_id").agg(F.count_distinct("order_id").alias("n_orders"))


def delivered_by_product(lines: DataFrame, trips: DataFrame, products: DataFrame) -> DataFrame:
    """``product_name, n_items``: delivered lines per product name, sorted by name."""
    per_product = (delivered_line_groups(lines, trips, ["product_id"])
                   .groupBy("product_id").agg(F.sum("n").alias("n")))
    return (per_product.join(products.select("product_id", "product_name"), "product_id")
            .groupBy("product_name").agg(F.sum("n").cast("long").alias("n_items"))
            .orderBy(F.col("product_name").asc_nulls_first()))


def customer_product_mix(lines: DataFrame, trips: DataFrame | None, products: DataFrame) -> DataFrame:
    """``customer_id, product_name, n_items`` in long form, sorted by customer.

    Delivered lines only; with ``trips=None`` every ordered line counts.
    """
    if trips is None:
        counts = lines.groupBy("customer_id", "product_id").agg(_one())
    else:
        counts = (delivered_line_groups(lines, trips, ["customer_id", "product_id"])
                  .groupBy("customer_id", "product_id").agg(F.sum("n").alias("n")))
    return (counts.join(products.select("product_id", "product_name"), "product_id")
            .groupBy("customer_id", "product_name").agg(F.sum("n").cast("long").alias("n_items"))
            .orderBy(F.col("customer_id").asc_nulls_first(), F.col("product_name").asc_nulls_first()))


def largest_orders(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered orders with the most lines, all ties kept, with rank 1.

    The maximum is a one-row aggregate joined back on the count, so no window
    has to pull every order into one partition.
    """
    counts = (delivered_line_groups(lines, trips, ["customer_id"])
              .groupBy("order_id", "customer_id").agg(F.sum("n").cast("long").alias("n_items")))
    return rows_at_max(counts, "n_items").select(
        "order_id", "customer_id", "n_items", F.lit(1).cast("int").alias("rank"))


def _with_change_flags(lines: DataFrame) -> DataFrame:
    ex, xt = F.size(list_column(lines, "exclusions")), F.size(list_column(lines, "extras"))
    return lines.select("order_id", "customer_id",
                        ((ex > 0) | (xt > 0)).alias("_changed"), ((ex > 0) & (xt > 0)).alias("_both"))


def _raw_change_flags(lines: DataFrame) -> DataFrame:
    """The raw-text predicates where text compares ignoring case and trailing spaces,
    and any comparison with NULL is not true (so a line may match both or neither)."""
    ex = F.lower(F.rtrim("exclusions"))
    xt = F.lower(F.rtrim("extras"))
    changed = ((ex != "") & (ex != "null")) | ((xt != "") & (xt != "null"))
    unchanged = (ex == "") | ((ex == "null") & (xt == "")) | (xt == "null")
    return lines.select("order_id", "customer_id", F.coalesce(changed, F.lit(False)).alias("_changed"),
                        F.coalesce(unchanged, F.lit(False)).alias("_unchanged"))


def change_split(lines: DataFrame, trips: DataFrame, raw_flags: bool = False) -> DataFrame:
    """``customer_id, n_changed, n_unchanged`` over delivered lines, sorted by customer.

    By default a line is changed when either parsed list is non-empty and the two
    counts are disjoint. ``raw_flags=True`` applies the literal raw-text tests,
    which are evaluated independently.
    """
    if raw_flags:
        flagged = _raw_change_flags(lines)
        groups = delivered_line_groups(flagged, trips, ["customer_id", "_changed", "_unchanged"])
        unchanged = F.col("_unchanged")
    else:
        flagged = _with_change_flags(lines)
        groups = delivered_line_groups(flagged, trips, ["customer_id", "_changed"])
        unchanged = ~F.col("_changed")
    return (groups.groupBy("customer_id").agg(
        F.sum(F.when(F.col("_changed"), F.col("n")).otherwise(0)).cast("long").alias("n_changed"),
        F.sum(F.when(unchanged, F.col("n")).otherwise(0)).cast("long").alias("n_unchanged"))
        .orderBy(F.col("customer_id").asc_nulls_first()))


def both_changes(lines: DataFrame, trips: DataFrame, by: str | None = "customer_id") -> DataFrame:
    """Delivered lines with both an exclusion and an extra, per ``by`` (zeros kept) or in total."""
    groups = delivered_line_groups(_with_change_flags(lines), trips, ["customer_id", "_both"])
    agg = F.coalesce(F.sum(F.when(F.col("_both"), F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("n_both")
    if by is None:
        return groups.agg(agg)
    return groups.groupBy(by).agg(agg).orderBy(F.col(by).asc_nulls_first())


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """``hour_of_day, n_items`` over all lines; a NULL time forms its own row."""
    return lines.groupBy(F.hour("order_time").alias("hour_of_day")).agg(_one("n_items"))


def volume_by_weekday(lines: DataFrame, shift_days: int = 0, unit: str = "item") -> DataFrame:
    """``day_of_week, volume``: lines (or distinct orders with ``unit='order'``) per weekday
    name of the order date, optionally after adding ``shift_days`` days."""
    day = F.col("order_time").cast("date")
    if shift_days:
        day = F.date_add(day, shift_days)
    volume = F.count_distinct("order_id") if unit == "order" else F.count(F.lit(1))
    return lines.groupBy(weekday_name(day).alias("day_of_week")).agg(volume.alias("volume"))


def weekday_hour_volume(lines: DataFrame) -> DataFrame:
    """``day_of_week, hour_of_day, n_items`` for staffing; both NULL for a NULL time."""
    return lines.groupBy(weekday_name(F.col("order_time").cast("date")).alias("day_of_week"),
                         F.hour("order_time").alias("hour_of_day")).agg(_one("n_items"))
