"""Streaming jobs: continuous ingest and live reports with exactly-once results.

Each job reads raw tables as file streams with declared schemas, keeps its
progress in a checkpoint folder, and stores results so that a stopped job
restarted from its checkpoint neither loses nor repeats rows:

* appends go to Spark's file sink, whose commit log makes them exactly-once;
* other outputs are written per micro-batch to a ``BatchLog``, which commits each
  batch once with a marker file, so a retried batch is not recorded twice;
* live aggregates run in complete mode and readers take the newest committed
  batch. No writer deletes or overwrites files.

The ``(spark, folder)`` functions run a job until all available input is
processed (``availableNow``) and return the stored result; the ``start_*``
functions take a trigger for continuous runs.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ordercraft.operators.delivery import combine_progress, order_progress, overdue_orders
from ordercraft.operators.prepare import clean_lines, clean_trips
from ordercraft.operators.sessions import shift_sessions
from ordercraft.session import job_dir
from ordercraft.sources.schemas import CLEAN_TRIPS, ORDER_PROGRESS, RATINGS
from ordercraft.sources.storage import BatchLog, BucketedTable, VersionedTable
from ordercraft.sources.tables import read_table, stream_table


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def _log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Record each micro-batch once in the batch log at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        BatchLog(batch.sparkSession, path).write(batch, batch_id)
    return write


HOURLY = "window_start timestamp_ntz, window_end timestamp_ntz, n_items bigint"
DAILY = "rating_date date, n_ratings bigint, avg_rating double"
ORDER_COUNTS = StructType([StructField("order_id", LongType()), StructField("product_id", LongType()),
                           StructField("trip", CLEAN_TRIPS), StructField("n", LongType())])


# Ingest

def start_lines_ingest(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append cleaned lines to the Parquet table at ``table``; identical rows stay separate rows."""
    writer = (clean_lines(lines).writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def lines_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "lines_stream_ingest", folder)
    _finish(start_lines_ingest(stream_table(spark, folder, "order_lines"), f"{root}/lines", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/lines")


def start_ratings_append(ratings: DataFrame, table: str, quarantine: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Route each micro-batch of ratings: 1 to 5 to ``table``, NULL or out of range to ``quarantine``."""
    to_table, to_quarantine = _log_writer(table), _log_writer(quarantine)

    def route(batch: DataFrame, batch_id: int) -> None:
        valid = F.coalesce(F.col("rating").between(1, 5), F.lit(False))
        batch = batch.persist()
        try:
            to_table(batch.where(valid), batch_id)
            to_quarantine(batch.where(~valid), batch_id)
        finally:
            batch.unpersist()

    writer = ratings.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def ratings_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "ratings_stream_append", folder)
    _finish(start_ratings_append(stream_table(spark, folder, "ratings"), f"{root}/ratings", f"{root}/quarantine",
                                 f"{root}/checkpoint"))
    return BatchLog(spark, f"{root}/ratings").read_all(RATINGS)


# Live aggregates

def start_hourly_volume(lines: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Items per one-hour window of order time. No watermark: a line counts however late it
    arrives, and the state holds one row per hour of the calendar, not per line."""
    counts = (lines.where(F.col("order_time").isNotNull())
              .groupBy(F.window("order_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_items"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_items"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_log_writer(result))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def hourly_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "hourly_volume_stream", folder)
    _finish(start_hourly_volume(stream_table(spark, folder, "order_lines"), f"{root}/result", f"{root}/checkpoint"))
    return BatchLog(spark, f"{root}/result").read_latest(HOURLY)


def start_daily_ratings(ratings: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Daily count and mean of ratings 1 to 5; late rows update their own day."""
    daily = (ratings.where(F.col("rating").between(1, 5))
             .groupBy(F.col("rated_at").cast("date").alias("rating_date"))
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    writer = (daily.writeStream.outputMode("complete").foreachBatch(_log_writer(result))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def daily_rating_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "daily_rating_stream", folder)
    _finish(start_daily_ratings(stream_table(spark, folder, "ratings"), f"{root}/result", f"{root}/checkpoint"))
    return BatchLog(spark, f"{root}/result").read_latest(DAILY)


def _delivered_stream(trips: DataFrame) -> DataFrame:
    """Delivered trips of a trip stream."""
    return clean_trips(trips).where(F.col("pickup_time").isNotNull() & F.col("distance_km").isNotNull()
                                    & F.col("duration_min").isNotNull())


def start_delivered_by_product(lines: DataFrame, trips: DataFrame, counts: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Store, per micro-batch, how many lines of each product and which delivered trips came in for each order.

    A trip may follow its lines, or they it, at any distance. So the stream keeps no state to join them in:
    `delivered_so_far` pairs the stored counts, which are far fewer than the lines.
    """
    trip_columns = [f.name for f in CLEAN_TRIPS.fields]
    arrivals = lines.select("order_id", "product_id", F.lit(None).cast(CLEAN_TRIPS).alias("trip")).unionByName(
        _delivered_stream(trips).select("order_id", F.lit(None).cast("long").alias("product_id"), F.struct(*trip_columns).alias("trip")))
    write = _log_writer(counts)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("order_id", "product_id", "trip").agg(F.count(F.lit(1)).alias("n")), batch_id)

    writer = arrivals.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def delivered_so_far(spark: SparkSession, counts: str) -> DataFrame:
    """``product_id, n_items``: delivered items per product in all that `start_delivered_by_product` stored."""
    stored = BatchLog(spark, counts).read_all(ORDER_COUNTS)
    per_order = stored.where("trip is null").groupBy("order_id", "product_id").agg(F.sum("n").alias("n"))
    n_trips = stored.where("trip is not null").select("trip").distinct().groupBy("trip.order_id").agg(F.count(F.lit(1)).alias("n_trips"))
    return per_order.join(n_trips, "order_id").groupBy("product_id").agg(F.sum(F.col("n") * F.col("n_trips")).cast("long").alias("n_items"))


def delivered_by_product_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "delivered_by_product_stream", folder)
    _finish(start_delivered_by_product(stream_table(spark, folder, "order_lines"), stream_table(spark, folder, "trips"),
                                       f"{root}/counts", f"{root}/checkpoint"))
    return delivered_so_far(spark, f"{root}/counts")


def start_trip_landing(trips: DataFrame, landing: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land delivered trips per micro-batch; sessions are then cut over everything landed,
    so late pickups join or split the sessions they fall into."""
    writer = _delivered_stream(trips).writeStream.foreachBatch(_log_writer(landing)).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def courier_shift_sessions(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "courier_shift_sessions", folder)
    _finish(start_trip_landing(stream_table(spark, folder, "trips"), f"{root}/landing", f"{root}/checkpoint"))
    return shift_sessions(BatchLog(spark, f"{root}/landing").read_all(CLEAN_TRIPS).distinct())


OVERDUE = "order_id bigint, due_time timestamp_ntz, pickup_time timestamp_ntz"


def start_overdue_orders(lines: DataFrame, trips: DataFrame, quotes: DataFrame, root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the list of overdue orders current in the versioned table ``<root>/overdue`` while lines and trips arrive.

    What is known of each order lies in a stored table, of which a micro-batch rewrites the buckets it touches. So
    rows count however late they come, and a batch that is repeated after a restart changes nothing.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = BucketedTable(spark, f"{root}/progress", "order_id", ORDER_PROGRESS).merge(combine_progress(batch), combine_progress)
        VersionedTable(spark, f"{root}/overdue", "overdue_orders").commit(overdue_orders(progress, quotes))

    writer = order_progress(lines, trips).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def overdue_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = job_dir(spark, "overdue_orders_stream", folder)
    _finish(start_overdue_orders(stream_table(spark, folder, "order_lines"), stream_table(spark, folder, "trips"),
                                 read_table(spark, folder, "delivery_quotes"), root, f"{root}/checkpoint"))
    return VersionedTable(spark, f"{root}/overdue", "overdue_orders").current(OVERDUE)
