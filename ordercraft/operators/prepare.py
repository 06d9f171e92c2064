"""Preparation: typed lines and trips, delivered trips, stable line ids, exploded id lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.window import Window

from ordercraft.functions.text import (
    clean_cancellation, id_list, parse_distance_km, parse_duration_min, parse_pickup,
)
from ordercraft.sources.storage import save_named

LINE_COLUMNS = ["order_id", "customer_id", "product_id", "exclusions", "extras", "order_time"]
TRIP_COLUMNS = ["order_id", "courier_id", "pickup_time", "distance_km", "duration_min", "cancellation"]
# Order in which line ids are handed out; the raw list text is compared, not the parsed ids.
RECORD_ORDER = ["order_id", "product_id", "exclusions", "extras", "customer_id", "order_time"]
COPIES_AT_ONCE = 1 << 16
# Lines are numbered together for so many bits of neighbouring order ids.
ORDER_BITS = 14
# From so many lines on, neighbouring orders are taken to hold copies, which are then counted before the shuffle.
MANY_LINES = 1 << 21


def list_column(lines: DataFrame, column: str) -> Column:
    """The id list of ``column``: parsed from the raw text, or taken as it is when the
    lines were already cleaned (staged lines carry ``array<int>``)."""
    if isinstance(lines.schema[column].dataType, ArrayType):
        return F.col(column)
    return id_list(column)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse ``exclusions`` and ``extras`` into ``array<int>``; every row and other column is kept.

    Already cleaned lines pass through unchanged.
    """
    return lines.withColumns({"exclusions": list_column(lines, "exclusions"),
                              "extras": list_column(lines, "extras")})


def clean_trips(trips: DataFrame) -> DataFrame:
    """Typed trips: pickup timestamp, distance in km, whole minutes and a cancellation reason or NULL.

    Already cleaned trips (with ``distance_km``) pass through unchanged.
    """
    if "distance_km" in trips.columns:
        return trips.select(*TRIP_COLUMNS)
    return trips.select(
        "order_id", "courier_id",
        parse_pickup("pickup_time").alias("pickup_time"),
        parse_distance_km("distance").alias("distance_km"),
        parse_duration_min("duration").alias("duration_min"),
        clean_cancellation("cancellation").alias("cancellation"),
    )


def delivered_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips whose pickup, distance and duration are all known; copies are kept."""
    return clean_trips(trips).where(
        F.col("pickup_time").isNotNull() & F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull())


def delivered_trip_rows(trips: DataFrame) -> DataFrame:
    """Distinct delivered trips: the trips every delivery report pairs with order lines.

    Cleaned trips are de-duplicated first and the delivered test is applied to
    each distinct row. The test is tied to the row count of the group, so the
    optimizer keeps it above the aggregate instead of pushing a copy of the text
    parsing into a filter below it: each raw value is parsed once.
    """
    known = F.col("pickup_time").isNotNull() & F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull()
    return trip_copies(trips).where(F.when(known, F.col("_copies")) > 0).select(*TRIP_COLUMNS)


def trip_copies(trips: DataFrame) -> DataFrame:
    """Distinct cleaned trips with their number of copies (one shared aggregate, so every
    report in a plan that needs distinct trips reuses one shuffle); trips stored that way are taken as they are."""
    if "_copies" in trips.columns:
        return trips
    return clean_trips(trips).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def trip_reports(trips: DataFrame) -> DataFrame:
    """Cleaned trips, exact copies of a raw report once.

    Reports that differ in their text only (``12km`` and ``12 km``) stay two. Trips
    that were cleaned before have lost that difference.
    """
    return clean_trips(trips.distinct())


def delivered_orders(trips: DataFrame) -> DataFrame:
    """``order_id, n_trips``: how many distinct delivered trips each delivered order has.

    A delivered line is a line paired with each delivered trip of its order, so
    reports weigh pre-aggregated line counts by ``n_trips`` instead of joining
    every line to its trips.
    """
    return delivered_trip_rows(trips).groupBy("order_id").agg(F.count(F.lit(1)).alias("n_trips"))


def _rows_before(groups: list[str], order: list[str]) -> Column:
    """Sum of ``_n`` over the rows of the same group that come earlier in ``order`` (NULLs first)."""
    window = Window.partitionBy(*groups).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")


def _groups_before(groups: DataFrame, widths: list[int]) -> DataFrame:
    """``_group, _offset``: the sum of ``_n`` over all groups with a lesser number.

    Neighbouring groups are summed up in stretches of ``2 ** widths[0]`` numbers, these in wider
    ones and so on, so that no window holds more.
    """
    if not widths:
        return groups.select("_group", _rows_before([], ["_group"]).alias("_offset"))
    wide = groups.withColumn("_wide", F.shiftright("_group", widths[0]))
    above = _groups_before(wide.groupBy(F.col("_wide").alias("_group")).agg(F.sum("_n").alias("_n")), widths[1:]).select(
        F.col("_group").alias("_wide"), F.col("_offset").alias("_above"))
    return wide.withColumn("_inside", _rows_before(["_wide"], ["_group"])).join(above, "_wide").select(
        "_group", (F.col("_inside") + F.col("_above")).alias("_offset"))


def with_record_id(lines: DataFrame) -> DataFrame:
    """Number lines 1..N in ``RECORD_ORDER`` (NULLs first) without gaps.

    A line's id is the number of lines before it: those earlier among neighbouring order
    ids, which one shuffle brings together, and those of all lower order ids. Both are
    counts by values of the data. So ids depend neither on file order, partitioning and
    settings nor on any two reads of a shuffle agreeing. Where neighbouring orders have very
    many lines, identical ones are counted before the shuffle; elsewhere that would only fill
    the memory of the tasks that read the lines.
    """
    lines = lines.select(*LINE_COLUMNS)
    group = F.coalesce(F.shiftright("order_id", ORDER_BITS), F.lit(-(1 << 50)))  # lines without an order come first
    sizes = lines.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    crowded = F.broadcast(sizes.where(F.col("_n") >= MANY_LINES).select("_group"))
    grouped = lines.withColumn("_group", group)
    counted = grouped.join(crowded, "_group", "left_semi").groupBy("_group", *LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    rows = grouped.join(crowded, "_group", "left_anti").withColumn("_n", F.lit(1).cast("long")).unionByName(counted)
    offsets = _groups_before(sizes, [20, 20])
    numbered_rows = rows.withColumn("_inside", _rows_before(["_group"], RECORD_ORDER)).join(offsets, "_group").withColumn(
        "_before", F.col("_inside") + F.col("_offset"))

    # Copies are written out in stretches, so that no array grows with their number.
    stretches = numbered_rows.withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
    last = F.least(F.col("_from") + COPIES_AT_ONCE, F.col("_n"))
    return stretches.select(
        F.explode(F.sequence(F.col("_before") + F.col("_from") + 1, F.col("_before") + last)).alias("record_id"),
        *LINE_COLUMNS)


def numbered(lines: DataFrame) -> DataFrame:
    """Lines with ``record_id``: staged lines keep theirs, raw lines are numbered."""
    return lines if "record_id" in lines.columns else with_record_id(lines)


def numbered_clean_lines(lines: DataFrame) -> DataFrame:
    """Lines numbered on their raw text, then parsed."""
    return clean_lines(with_record_id(lines))


def normalize_names(products: DataFrame, components: DataFrame) -> DataFrame:
    """Products and components as one ``kind, id, name`` text dimension, names unchanged."""
    return (products.select(F.lit("product").alias("kind"), F.col("product_id").cast("long").alias("id"),
                            F.col("product_name").cast("string").alias("name"))
            .unionByName(components.select(F.lit("component").alias("kind"),
                                           F.col("component_id").cast("long").alias("id"),
                                           F.col("component_name").cast("string").alias("name"))))


def explode_recipes(recipes: DataFrame) -> DataFrame:
    """One row per standard component id of each recipe, repeats and unknown ids kept."""
    return recipes.select("product_id", F.explode(id_list("components")).alias("component_id"))


def explode_list(numbered_lines: DataFrame, column: str) -> DataFrame:
    """One row per parsed id of ``column`` on each numbered line: ``record_id, product_id, component_id``."""
    return numbered_lines.select("record_id", "product_id",
                                 F.explode(list_column(numbered_lines, column)).alias("component_id"))


def explode_extras(numbered_lines: DataFrame) -> DataFrame:
    return explode_list(numbered_lines, "extras")


def explode_exclusions(numbered_lines: DataFrame) -> DataFrame:
    return explode_list(numbered_lines, "exclusions")


def recipe_components(recipes: DataFrame, components: DataFrame) -> DataFrame:
    """Recipe rows with a known component, named: ``product_id, component_id, component_name``."""
    return explode_recipes(recipes).join(components.select("component_id", "component_name"), "component_id") \
        .select("product_id", "component_id", "component_name")


def recipe_arrays(recipes: DataFrame, components: DataFrame) -> DataFrame:
    """``product_id, recipe``: each product's known recipe components as an array of
    ``struct<component_name, component_id>`` sorted by name then id, repeats kept.

    One row per product of the menu, so joining it to order lines on
    ``product_id`` broadcasts when the menu is small and shuffles otherwise.
    """
    return (recipe_components(recipes, components)
            .groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct("component_name", "component_id"))).alias("recipe")))


def stage(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Keep a result for later reports under ``name``.

    With a path the rows are stored as the next version of the Parquet table
    there and the name is bound to it; without one the frame is cached.
    """
    if path is None:
        df = df.persist()
        df.createOrReplaceTempView(name)
        return df
    return save_named(df, name, path)


def delivered_line_groups(lines: DataFrame, trips: DataFrame, line_keys: list[str] | tuple = (),
                          trip_keys: list[str] | tuple = ()) -> DataFrame:
    """Delivered lines, pre-aggregated: ``order_id, *line_keys, *trip_keys, n``.

    A delivered line is a line paired with a distinct delivered trip of its
    order. Lines are first counted per ``(order_id, *line_keys)`` and trips per
    ``(order_id, *trip_keys)``; both counts shrink map-side before the shuffle,
    so a large order costs one row, and the join on ``order_id`` multiplies the
    counts back: ``n`` is the number of delivered lines each output row stands for.
    """
    per_order = lines.groupBy("order_id", *line_keys).agg(F.count(F.lit(1)).alias("_lines"))
    per_trip = delivered_trip_rows(trips).groupBy("order_id", *trip_keys).agg(F.count(F.lit(1)).alias("_trips"))
    return (per_order.join(per_trip, "order_id")
            .select("order_id", *line_keys, *trip_keys, (F.col("_lines") * F.col("_trips")).alias("n")))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals its maximum, all ties kept.

    The maximum is a one-row aggregate joined back on the value (a broadcast of
    exactly one row), so no window pulls the rows into one partition.
    """
    top = df.agg(F.max(column).alias(column))
    return df.join(F.broadcast(top), column).select(*df.columns)
