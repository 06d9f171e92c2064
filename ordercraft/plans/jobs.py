"""Jobs that store tables: staging, the ratings store, keyed merges and the full report batch.

Every job writes below ``job_dir(spark, <job>, folder)`` in the session's shared
working folder, binds a name to each stored table and returns what it stored,
read back. Reruns replace their tables instead of appending to them.
"""

from __future__ import annotations

import inspect
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ordercraft.operators import customers, prepare, quality, recipes
from ordercraft.operators import ratings as rating_ops
from ordercraft.plans import reports
from ordercraft.sources.storage import BucketedTable, VersionedTable, exists, fingerprint, list_runs, mark, save_clustered, save_named
from ordercraft.session import job_dir
from ordercraft.sources import Tables
from ordercraft.sources.schemas import CLEAN_TRIPS, RATINGS, SCHEMAS


def stage_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store numbered, cleaned lines as ``staged_lines`` and cleaned trips as ``staged_trips``, both in
    buckets by order, so that reports join them without a shuffle; return the stored lines."""
    t = Tables(spark, folder)
    root = job_dir(spark, "stage_tables", folder)
    save_clustered(prepare.clean_trips(t.trips), "staged_trips", f"{root}/trips", "order_id")
    return save_clustered(prepare.numbered_clean_lines(t.order_lines), "staged_lines", f"{root}/lines", "order_id")


def stage_cleaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly ingest: read lines and trips with declared schemas (failing on a mismatch),
    store typed tables and the quarantine of present values that fail to parse;
    return the stored quarantine."""
    t = Tables(spark, folder, verify=True)
    lines, trips = t.order_lines, t.trips
    root = job_dir(spark, "stage_cleaned_orders", folder)
    save_named(prepare.numbered_clean_lines(lines), "staged_lines", f"{root}/lines")
    save_named(prepare.clean_trips(trips), "staged_trips", f"{root}/trips")
    return save_named(quality.quarantine(lines, trips), "quarantine", f"{root}/quarantine")


def build_recipe_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the named recipe components as ``menu_recipes`` for ingredient reports."""
    t = Tables(spark, folder)
    root = job_dir(spark, "build_recipe_tables", folder)
    return save_named(recipes.build_recipe_table(t.recipes, t.products, t.components), "menu_recipes",
                      f"{root}/menu_recipes")


def _new_store(spark: SparkSession, job: str, folder: str) -> str:
    """Where a run of ``job`` starts an empty store of its own."""
    return f"{job_dir(spark, job, folder)}/store-{uuid.uuid4().hex}"


def erase_inactive_customers(spark: SparkSession, folder: str, cutoff: str = "2022-01-01") -> DataFrame:
    """Store order lines and ratings anew as ``cleared_lines`` and ``cleared_ratings``, without the personal data of
    customers who ordered nothing since ``cutoff``; return how many rows of each order still hold any.

    Each run writes to a new place and reads only ``folder``, so a run after a stop clears every review again, and no
    version stored here ever held an erased value. The tables in ``folder`` still hold them: delete those once the
    stored ones have taken their place.
    """
    t = Tables(spark, folder)
    root = _new_store(spark, "erase_inactive_customers", folder)
    lines, ratings = customers.without_inactive_customers(t.order_lines, t.ratings, cutoff)
    return customers.named_rows_per_order(save_named(lines, "cleared_lines", f"{root}/lines"),
                                          save_named(ratings, "cleared_ratings", f"{root}/ratings"))


def append_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty ratings store and append the ratings batch unchanged."""
    t = Tables(spark, folder)
    return rating_ops.append_ratings(t.ratings, _new_store(spark, "append_ratings", folder))


def append_ratings_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty ratings store and append the batch with its ``is_valid`` flag."""
    t = Tables(spark, folder)
    return rating_ops.append_ratings(t.ratings, _new_store(spark, "append_ratings_validated", folder), trips=t.trips)


def ratings_monthly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty ratings store and append the ratings to it month by month."""
    return rating_ops.load_by_month(Tables(spark, folder).ratings, _new_store(spark, "ratings_monthly_load", folder))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the delivery report of rated, delivered orders as ``delivery_report``."""
    return save_named(reports.delivery_report(spark, folder), "delivery_report", job_dir(spark, "delivery_report", folder) + "/report")


def merge_latest_ratings(batch: DataFrame, table: BucketedTable) -> DataFrame:
    """Upsert ``batch`` into the ratings table keyed by order, keeping each order's latest
    rating; a late older row never replaces a newer one and re-applying a batch changes nothing."""
    return table.merge(batch, rating_ops.latest_per_order)


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ratings into the stored table of each order's latest one, bound to ``latest_ratings``."""
    table = BucketedTable(spark, job_dir(spark, "latest_ratings", folder), "order_id", RATINGS)
    merged = merge_latest_ratings(Tables(spark, folder).ratings, table)
    merged.createOrReplaceTempView("latest_ratings")
    return merged


TRIP_REPORTS = StructType([*CLEAN_TRIPS.fields, StructField("is_conflict", BooleanType())])


def _with_conflicts(reports_: DataFrame) -> DataFrame:
    """Distinct reports (NULLs equal) and whether their order has several. Copies collapse before the
    shuffle, and no order's rows are gathered into one list."""
    rows = reports_.drop("is_conflict").distinct()
    per_order = rows.groupBy("order_id").agg((F.count(F.lit(1)) > 1).alias("is_conflict"))
    return rows.join(per_order, "order_id")


def merge_trips(batch: DataFrame, table: BucketedTable) -> tuple[DataFrame, DataFrame]:
    """Merge cleaned trip reports and return the curated ones, one row per order, and the conflicting ones.

    An order whose reports all agree is curated; one with different reports goes, with all of them, to the
    conflicts. Re-applying a batch changes nothing.
    """
    merged = table.merge(batch.withColumn("is_conflict", F.lit(False)), _with_conflicts)
    return merged.where(~F.col("is_conflict")).drop("is_conflict"), merged.where("is_conflict").drop("is_conflict")


def trips_dedup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the trip reports into the stored table, bound to ``trips_curated`` and ``trips_conflicts``."""
    table = BucketedTable(spark, job_dir(spark, "trips_dedup_merge", folder), "order_id", TRIP_REPORTS)
    curated, conflicts = merge_trips(prepare.clean_trips(Tables(spark, folder).trips), table)
    curated.createOrReplaceTempView("trips_curated")
    conflicts.createOrReplaceTempView("trips_conflicts")
    return curated


# Jobs of the reports module that prepare or inspect raw text instead of reporting.
NOT_REPORTS = {"clean_lines", "clean_trips", "delivered_trips", "with_record_id", "normalize_names", "explode_recipes",
               "explode_extras", "explode_exclusions", "recipe_components", "raw_quality_report", "broken_references"}

# Reports that count exact copies of raw trip reports once, which cleaned trips no longer tell apart, or test the raw text of lines.
RAW_REPORTS = {"success_rate", "success_rate_exact", "cancellations_by_reason", "courier_scorecard", "change_split_raw_flags"}


# Reports of the batch that run at the same time, so that the last tasks of one do not leave the cluster idle.
REPORTS_AT_ONCE = 4
# Lines and trips in a bucket of the batch's staged tables, so that buckets neither grow with the input nor are many for a small one.
ROWS_PER_BUCKET = 1 << 18


def batch_reports() -> list[str]:
    """Every order, delivery, ingredient and pricing report of the reports module."""
    return [name for name, job in vars(reports).items() if inspect.isfunction(job) and job.__module__ == reports.__name__
            and not name.startswith("_") and name not in NOT_REPORTS]


def _stage_once(spark: SparkSession, root: str, name: str, buckets: int, build) -> DataFrame:
    """The committed staged table at ``root``, built and stored first when there is none.

    It is stored in buckets by order, so that reports group and join it by order without a shuffle.
    """
    path = VersionedTable(spark, root, name).latest_path()
    if path is None:
        return save_clustered(build(), name, root, "order_id", buckets)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def full_report_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every order, delivery, ingredient and pricing report to its own folder.

    The raw lines and trips are parsed once: cleaned, numbered lines and distinct cleaned
    trips are staged first and every report that does not count copies reads them instead of the raw text.
    Each run has a folder ``run=<n>`` below ``out`` and notes the fingerprint of its input files. A run that was
    stopped is taken up where it ended if its input is still the same; otherwise the next call starts anew from
    the tables as they are then, so no run mixes two states of them. Returns a manifest
    ``report, path, n_rows`` read back from the stored outputs.
    """
    out = (out or job_dir(spark, "full_report_batch", folder)).rstrip("/")
    runs = list_runs(spark, out)
    number = max(runs, default=0)
    inputs = f"_INPUTS-{fingerprint(spark, [f'{folder}/{name}.parquet' for name in SCHEMAS])}"
    if runs.get(number, True) or not exists(spark, f"{out}/run={number}/{inputs}"):
        number += 1
        mark(spark, f"{out}/run={number}/{inputs}")
    out = f"{out}/run={number}"
    raw = Tables(spark, folder)
    buckets = 1 + (raw.order_lines.count() + raw.trips.count()) // ROWS_PER_BUCKET
    staged = Tables(spark, folder, staged={
        "order_lines": _stage_once(spark, f"{out}/_staged/lines", "batch_lines", buckets,
                                   lambda: prepare.numbered_clean_lines(raw.order_lines)),
        "trips": _stage_once(spark, f"{out}/_staged/trips", "batch_trips", buckets, lambda: prepare.trip_copies(raw.trips)),
    })

    def stored_report(name: str) -> DataFrame:
        """The report's row of the manifest; the report is written first unless it was before the run stopped."""
        table = VersionedTable(spark, f"{out}/{name}", f"report_{name}")
        path = table.latest_path()
        if path is None:
            path = table.next_path()
            tables = raw if name in RAW_REPORTS else staged
            getattr(reports, name)(spark, folder, tables).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows")

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        rows = list(pool.map(stored_report, batch_reports()))
    mark(spark, f"{out}/_FINISHED")
    return reduce(DataFrame.unionByName, rows)
