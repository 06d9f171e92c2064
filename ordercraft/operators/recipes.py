"""Recipes and ingredients: standard components, change frequencies, line labels and usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ordercraft.operators.prepare import (
    delivered_trips, list_column, numbered, recipe_arrays, recipe_components, rows_at_max,
)


def standard_components(recipes: DataFrame, components: DataFrame, products: DataFrame) -> DataFrame:
    """``product_name, components``: known recipe component names, sorted, joined by ','."""
    named = recipe_components(recipes, components).join(products.select("product_id", "product_name"), "product_id")
    return named.groupBy("product_name").agg(
        F.array_join(F.array_sort(F.collect_list("component_name")), ",").alias("components"))


def _frequency(lines: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Occurrences of known component ids in a parsed list, per component name.

    Ids are counted per id first (at most one row per component per task leaves
    the map side), then named and merged by name.
    """
    per_id = (lines.select(F.explode(list_column(lines, column)).alias("component_id"))
              .groupBy("component_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_id.join(components.select("component_id", "component_name"), "component_id")
            .groupBy("component_name").agg(F.sum("n").cast("long").alias("n")))


def _top(freq: DataFrame) -> DataFrame:
    return rows_at_max(freq, "n")


def extra_frequency(lines: DataFrame, components: DataFrame, top: bool = False) -> DataFrame:
    """``component_name, n``: times each component was added, over all lines (unsorted);
    with ``top`` only the most common, ties kept."""
    freq = _frequency(lines, components, "extras")
    return _top(freq) if top else freq


def exclusion_frequency(lines: DataFrame, components: DataFrame, top: bool = False) -> DataFrame:
    """``component_name, n``: times each component was excluded, most frequent first;
    with ``top`` only the most common, ties kept."""
    freq = _frequency(lines, components, "exclusions")
    if top:
        return _top(freq)
    return freq.orderBy(F.desc("n"), F.col("component_name").asc_nulls_first())


def _label(name: Column, excluded: Column, extra: Column, style: str) -> Column:
    ex_word, extra_sep = ("Exclude ", ", ") if style == "menu" else ("Exclusion ", ",")
    return F.concat_ws(
        " - ", name,
        F.when(F.size(excluded) > 0, F.concat(F.lit(ex_word), F.array_join(excluded, ", "))),
        F.when(F.size(extra) > 0, F.concat(F.lit("Extra "), F.array_join(extra, extra_sep))))


PATTERN = ["product_id", "_exclusions", "_extras"]


def _with_pattern(lines: DataFrame) -> DataFrame:
    """Lines with both change lists as keys, in which a missing text is empty."""
    blank = F.array().cast("array<int>") if isinstance(lines.schema["extras"].dataType, ArrayType) else F.lit("")
    return lines.withColumns({f"_{c}": F.coalesce(c, blank) for c in ("exclusions", "extras")})


def _patterns(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every known product and pair of change lists that occurs, once, with the product's name.

    Most lines share a few patterns, so texts are worked out for patterns and then joined to the lines.
    """
    return _with_pattern(lines).select(*PATTERN).distinct().join(products.select("product_id", "product_name"), "product_id")


def line_labels(lines: DataFrame, products: DataFrame, components: DataFrame, style: str = "sql") -> DataFrame:
    """``record_id, customer_id, product_id, order_time, label`` per line of a known product.

    The label is the product name, then 'Exclusion a, b' and 'Extra a,b' with
    known component names sorted by code point, joined by ' - '. ``style='menu'``
    writes 'Exclude' and always ', '. Lines without ``record_id`` are numbered.
    """
    patterns = _patterns(lines, products)
    ids = [F.transform(list_column(patterns, column), lambda i: F.struct(F.lit(extra).alias("_is_extra"), i.alias("component_id")))
           for column, extra in (("_exclusions", False), ("_extras", True))]
    named = patterns.select(*PATTERN, "product_name", F.inline_outer(F.concat(*ids))).join(
        components.select("component_id", "component_name"), "component_id", "left")
    excluded, extra = (F.array_sort(F.collect_list(F.when(F.col("_is_extra") == is_extra, F.col("component_name"))))
                       for is_extra in (False, True))
    texts = named.groupBy(*PATTERN).agg(F.first("product_name").alias("_name"), excluded.alias("_excluded"), extra.alias("_extra")).select(
        *PATTERN, _label(F.col("_name"), F.col("_excluded"), F.col("_extra"), style).alias("label"))
    return _with_pattern(numbered(lines)).join(texts, PATTERN).select("record_id", "customer_id", "product_id", "order_time", "label")


def line_components(lines: DataFrame, products: DataFrame, recipes: DataFrame, components: DataFrame,
                    style: str = "sql") -> DataFrame:
    """``record_id, components``: the product's recipe after exclusions, extras marked '2x'.

    Exclusion beats extra and extras outside the recipe are ignored. Entries are
    sorted by the unprefixed name; the text starts with the product name and ':'
    (': ' with ``style='menu'``). Lines of unknown products or with nothing left
    are absent. Lines without ``record_id`` are numbered.
    """
    patterns = _patterns(lines, products)
    patterns = patterns.withColumns({"_ex": list_column(patterns, "_exclusions"), "_xt": list_column(patterns, "_extras")}) \
        .join(recipe_arrays(recipes, components), "product_id")
    kept = F.filter("recipe", lambda c: ~F.array_contains(F.col("_ex"), c["component_id"]))  # sorted by name
    text = F.array_join(F.transform(kept, lambda c: F.concat(
        F.when(F.array_contains(F.col("_xt"), c["component_id"]), F.lit("2x")).otherwise(F.lit("")), c["component_name"])), ", ")
    sep = ": " if style == "menu" else ":"
    texts = patterns.where(F.size(kept) > 0).select(*PATTERN, F.concat(
        F.coalesce(F.concat("product_name", F.lit(sep)), F.lit("")), text).alias("components"))
    return _with_pattern(numbered(lines)).join(texts, PATTERN).select("record_id", "components")


def _line_configs(lines: DataFrame, trips: DataFrame | None, by_day: bool) -> DataFrame:
    """Lines reduced to distinct ``product_id, exclusions, extras`` (and day) with count ``m``.

    Most lines share a handful of change patterns per product, so the recipe is
    expanded once per pattern instead of once per line.
    """
    if trips is not None:
        lines = lines.join(delivered_trips(trips).select("order_id"), "order_id", "left_semi")
    keys = [F.col("product_id"), list_column(lines, "exclusions").alias("_ex"),
            list_column(lines, "extras").alias("_xt")]
    if by_day:
        keys.append(F.col("order_time").cast("date").alias("order_date"))
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))


def component_usage(lines: DataFrame, recipes: DataFrame, components: DataFrame, trips: DataFrame | None = None,
                    rule: str = "sql", by_day: bool = False) -> DataFrame:
    """``component_name, quantity`` (with ``order_date`` first when ``by_day``), largest first.

    ``rule='sql'``: each line pairs with every known recipe component of its
    product and adds 2 if the id is an extra, else 0 if excluded, else 1; extras
    outside the recipe add nothing. ``rule='net'``: a line uses
    max(0, recipe + extras - exclusions) of every known component, extras
    outside the recipe included. ``trips`` keeps delivered lines only.
    """
    configs = _line_configs(lines, trips, by_day)
    day = ["order_date"] if by_day else []
    recipe = recipe_arrays(recipes, components)
    if rule == "net":
        ids = F.transform("recipe", lambda c: c["component_id"])
        configs = (configs.join(recipe, "product_id", "left")
                   .withColumn("_r", F.coalesce(ids, F.array().cast("array<int>"))))

        def times(arr: str, c: Column) -> Column:
            return F.size(F.filter(arr, lambda i: i == c))

        candidates = F.array_distinct(F.concat("_r", "_xt"))
        per_id = F.transform(candidates, lambda c: F.struct(
            c.alias("component_id"),
            F.greatest(F.lit(0), times("_r", c) + times("_xt", c) - times("_ex", c)).alias("q")))
        used = (configs.select(*day, "m", F.inline(per_id))
                .groupBy(*day, "component_id").agg(F.sum(F.col("q") * F.col("m")).alias("quantity"))
                .join(components.select("component_id", "component_name"), "component_id"))
    else:
        pairs = configs.join(recipe, "product_id").select(*day, "m", "_ex", "_xt", F.inline("recipe"))
        value = (F.when(F.array_contains("_xt", F.col("component_id")), 2)
                 .when(F.array_contains("_ex", F.col("component_id")), 0).otherwise(1))
        used = pairs.select(*day, "component_name", (value * F.col("m")).alias("quantity"))
    result = used.groupBy(*day, "component_name").agg(F.sum("quantity").cast("long").alias("quantity"))
    if rule == "net":
        result = result.where(F.col("quantity") > 0)
    if by_day:
        return result.select("order_date", "component_name", "quantity")
    return result.orderBy(F.desc("quantity"), F.col("component_name").asc_nulls_first())


def build_recipe_table(recipes: DataFrame, products: DataFrame, components: DataFrame) -> DataFrame:
    """``product_id, product_name, component_id, component_name`` for every known recipe component."""
    return (recipe_components(recipes, components)
            .join(products.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "product_name", "component_id", "component_name"))


def demand_forecast(demand: DataFrame, first: str, last: str, weeks: int = 8) -> DataFrame:
    """``order_date, component_name, quantity, predicted`` for each day from ``first`` to ``last``.

    ``demand`` is the usage by day. The forecast of a day is the mean demand of the same weekday over
    the last ``weeks`` weeks before ``first``; a day without a row had no demand. Every component known
    before ``first`` gets a row for every day.
    """
    start = F.lit(first).cast("date")
    known = demand.where(F.col("order_date") < start)
    recent = F.col("order_date") >= F.date_sub(start, 7 * weeks)
    by_weekday = known.where(recent).groupBy("component_name", F.dayofweek("order_date").alias("_weekday")).agg(
        (F.sum("quantity") / weeks).alias("_mean"))
    days = known.select("component_name").distinct().select(
        "component_name", F.explode(F.sequence(start, F.lit(last).cast("date"))).alias("order_date"))
    return (days.withColumn("_weekday", F.dayofweek("order_date"))
            .join(by_weekday, ["component_name", "_weekday"], "left")
            .join(demand.where(F.col("order_date") >= start), ["order_date", "component_name"], "left")
            .select("order_date", "component_name", F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"),
                    F.coalesce("_mean", F.lit(0.0)).alias("predicted")))
