"""Stored tables: reruns replace, schemas are checked, merges keep the latest and streams resume."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ordercraft.plans import jobs
from ordercraft.sources.storage import BatchLog, BucketedTable, VersionedTable, list_runs
from ordercraft.sources.schemas import CLEAN_TRIPS, ORDER_LINES, RATINGS, SCHEMAS
from ordercraft.sources.tables import SchemaMismatch, Tables, read_table
from ordercraft.streaming import jobs as streaming


def test_batch_log_records_a_retried_batch_once(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="ordercraft-log-") + "/log")
    rows = spark.createDataFrame([(1, 2)], "product_id bigint, n_items bigint")
    log.write(rows, 0)
    log.write(rows, 0)
    log.write(rows, 1)
    assert log.read_all(rows.schema).count() == 2
    assert len(log.committed()) == 2


def test_staging_reruns_replace(spark, fixture_dir):
    first = jobs.stage_tables(spark, fixture_dir).count()
    second = jobs.stage_tables(spark, fixture_dir).count()
    assert first == second == 8
    assert spark.table("staged_trips").count() == 5
    quarantine = jobs.stage_cleaned_orders(spark, fixture_dir)
    assert quarantine.count() == 0
    assert jobs.stage_cleaned_orders(spark, fixture_dir).count() == 0


def test_reports_on_staged_tables_join_orders_without_a_shuffle(spark, fixture_dir, capsys):
    lines = jobs.stage_tables(spark, fixture_dir)
    staged = Tables(spark, fixture_dir, staged={"order_lines": lines, "trips": spark.table("staged_trips")})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        report = jobs.reports.delivered_by_product(spark, fixture_dir, staged)
        report.explain()
        shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
        assert shuffles and not [line for line in shuffles if "order_id" in line]
        assert sorted(map(tuple, report.collect())) == sorted(map(tuple, jobs.reports.delivered_by_product(spark, fixture_dir).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_declared_schema_is_enforced(spark):
    folder = tempfile.mkdtemp(prefix="ordercraft-badschema-")
    spark.createDataFrame([(1, "x")], "order_id string, courier_id string").write.parquet(f"{folder}/trips.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "trips", verify=True)


def files_below(folder: str) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_latest_rating_survives_late_older_rows(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="ordercraft-latest-"), "order_id", RATINGS)
    newer = spark.createDataFrame([(1, 2, "late", dt.datetime(2022, 1, 2)), (2, 5, None, dt.datetime(2022, 1, 1))],
                                  RATINGS)
    older = spark.createDataFrame([(1, 5, "early", dt.datetime(2022, 1, 1)), (2, 3, "tie", dt.datetime(2022, 1, 1))],
                                  RATINGS)
    jobs.merge_latest_ratings(newer, table)
    result = jobs.merge_latest_ratings(older, table)
    assert sorted((r.order_id, r.rating, r.review) for r in result.collect()) == [(1, 2, "late"), (2, 5, None)]
    again = jobs.merge_latest_ratings(older, table)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.collect()))


def test_a_merge_of_one_order_leaves_other_buckets_alone(spark):
    root = tempfile.mkdtemp(prefix="ordercraft-buckets-")
    table = BucketedTable(spark, root, "order_id", RATINGS, buckets=8)
    t = dt.datetime(2022, 1, 1)
    # Made-up ratings of 100 orders, then a newer one of a single order.
    jobs.merge_latest_ratings(spark.createDataFrame([(i, 3, None, t) for i in range(100)], RATINGS), table)
    before, files = table.paths(), files_below(root)
    merged = jobs.merge_latest_ratings(spark.createDataFrame([(7, 1, "cold", t + dt.timedelta(days=1))], RATINGS), table)
    assert len(before) == 8 and len(before.items() ^ table.paths().items()) == 2
    assert files.items() <= files_below(root).items()
    assert {r.order_id: r.rating for r in merged.collect()} == {i: 1 if i == 7 else 3 for i in range(100)}
    assert table.merge(merged.limit(0), lambda rows: rows).count() == 100


def test_trip_merge_sets_conflicts_aside(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="ordercraft-trips-"), "order_id", jobs.TRIP_REPORTS)
    t = dt.datetime(2022, 1, 1, 12)
    batch = spark.createDataFrame([(1, 7, t, None, 10, None), (1, 7, t, None, 10, None), (2, 8, t, None, 10, None),
                                   (2, 9, t, None, 10, None)], CLEAN_TRIPS)
    for _ in range(2):
        curated, conflicts = jobs.merge_trips(batch, table)
        assert [r.order_id for r in curated.collect()] == [1]
        assert [r.order_id for r in conflicts.collect()] == [2, 2]
    # A different report of the curated order arrives later, and leaves nothing curated.
    curated, conflicts = jobs.merge_trips(spark.createDataFrame([(1, 7, t, None, 11, None)], CLEAN_TRIPS), table)
    assert curated.count() == 0 and sorted(r.order_id for r in conflicts.collect()) == [1, 1, 2, 2]


def test_line_stream_resumes_without_loss_or_repeats(spark):
    source = tempfile.mkdtemp(prefix="ordercraft-stream-src-")
    out = tempfile.mkdtemp(prefix="ordercraft-stream-out-")
    t = dt.datetime(2022, 1, 1, 12)
    # Made-up order lines for the test, arriving as two files; the second holds a copy and a late row.
    first = [(1, 10, 1, "2, 3", None, t), (1, 10, 1, "2, 3", None, t)]
    second = [(2, 11, 2, "x", "null", t + dt.timedelta(hours=1)), (3, 12, 1, "", "", dt.datetime(2021, 1, 1))]
    spark.createDataFrame(first, ORDER_LINES).coalesce(1).write.parquet(f"{source}/batch1")
    lines = spark.readStream.schema(ORDER_LINES).parquet(f"{source}/*")
    streaming.start_lines_ingest(lines, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    spark.createDataFrame(second, ORDER_LINES).coalesce(1).write.parquet(f"{source}/batch2")
    lines = spark.readStream.schema(ORDER_LINES).parquet(f"{source}/*")
    streaming.start_lines_ingest(lines, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    streaming.start_lines_ingest(lines, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    stored = spark.read.parquet(f"{out}/table")
    assert stored.count() == 4
    assert stored.where(F.col("order_id") == 1).first().exclusions == [2, 3]


def test_hourly_stream_counts_late_rows(spark):
    source = tempfile.mkdtemp(prefix="ordercraft-hourly-src-")
    out = tempfile.mkdtemp(prefix="ordercraft-hourly-out-")
    t = dt.datetime(2022, 1, 1, 12, 30)
    # Made-up lines: the second file arrives later and holds a row for an hour already reported.
    spark.createDataFrame([(1, 1, 1, "", "", t), (2, 1, 1, "", "", t + dt.timedelta(hours=5))],
                          ORDER_LINES).coalesce(1).write.parquet(f"{source}/a")
    lines = spark.readStream.schema(ORDER_LINES).parquet(f"{source}/*")
    streaming.start_hourly_volume(lines, f"{out}/result", f"{out}/checkpoint").awaitTermination()
    spark.createDataFrame([(3, 1, 1, "", "", t), (4, 1, 1, "", "", None)],
                          ORDER_LINES).coalesce(1).write.parquet(f"{source}/b")
    lines = spark.readStream.schema(ORDER_LINES).parquet(f"{source}/*")
    streaming.start_hourly_volume(lines, f"{out}/result", f"{out}/checkpoint").awaitTermination()
    got = {r.window_start: r.n_items for r in BatchLog(spark, f"{out}/result").read_latest(streaming.HOURLY).collect()}
    assert got == {dt.datetime(2022, 1, 1, 12): 2, dt.datetime(2022, 1, 1, 17): 1}


def test_full_batch_resumes(spark, fixture_dir):
    out = tempfile.mkdtemp(prefix="ordercraft-batch-")
    manifest = {r.report: r.n_rows for r in jobs.full_report_batch(spark, fixture_dir, out).collect()}
    assert manifest["item_count"] == 1 and len(manifest) == len(jobs.batch_reports())
    assert list_runs(spark, out) == {1: True}


def test_full_batch_holds_the_delivery_report_and_the_split_by_raw_text(spark, fixture_dir, monkeypatch):
    wanted = {"delivery_report", "change_split_raw_flags"}
    names = [name for name in jobs.batch_reports() if name in wanted]
    monkeypatch.setattr(jobs, "batch_reports", lambda: names)
    rows = jobs.full_report_batch(spark, fixture_dir, tempfile.mkdtemp(prefix="ordercraft-batch-")).collect()
    assert {r.report for r in rows} == wanted
    for row in rows:
        direct = getattr(jobs.reports, row.report)(spark, fixture_dir)
        assert sorted(map(str, spark.read.parquet(row.path).collect())) == sorted(map(str, direct.collect()))


def test_full_batch_runs_reports_together_on_tables_stored_by_order(spark, fixture_dir, monkeypatch):
    together, plans = threading.Barrier(2, timeout=60), []

    def report(spark, folder, tables):
        together.wait()  # fails unless another report runs at the same time
        per_order = tables.order_lines.groupBy("order_id").count().join(tables.trips.groupBy("order_id").agg(F.max("distance_km")), "order_id")
        plans.append(per_order._jdf.queryExecution().executedPlan().toString())
        return per_order

    monkeypatch.setattr(jobs, "batch_reports", lambda: ["item_count", "order_count_total"])
    for name in jobs.batch_reports():
        monkeypatch.setattr(jobs.reports, name, report)
    rows = jobs.full_report_batch(spark, fixture_dir, tempfile.mkdtemp(prefix="ordercraft-batch-")).collect()
    assert [r.n_rows for r in rows] == [5, 5]
    assert len(plans) == 2 and not any("Exchange hashpartitioning" in plan for plan in plans)


def test_full_report_batch_sees_new_input_after_a_finished_run_and_resumes_a_stopped_one(spark, fixture_dir, monkeypatch):
    monkeypatch.setattr(jobs, "batch_reports", lambda: ["item_count", "order_count_total"])
    folder, out = tempfile.mkdtemp(prefix="ordercraft-input-") + "/in", tempfile.mkdtemp(prefix="ordercraft-batch-")
    shutil.copytree(fixture_dir, folder)

    def items() -> int:
        path = {r.report: r.path for r in jobs.full_report_batch(spark, folder, out).collect()}["item_count"]
        return spark.read.parquet(path).first()[0]

    assert items() == 8
    spark.read.parquet(f"{fixture_dir}/order_lines.parquet").write.mode("append").parquet(f"{folder}/order_lines.parquet")
    spark.catalog.refreshByPath(folder)
    assert items() == 16

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.reports, "order_count_total", stopped)
        with pytest.raises(RuntimeError):
            jobs.full_report_batch(spark, folder, out)
    assert list_runs(spark, out) == {1: True, 2: True, 3: False}
    assert items() == 16
    assert list_runs(spark, out) == {1: True, 2: True, 3: True}

    # Prices change after a run is stopped: its lines must not meet them.
    with monkeypatch.context() as patch:
        patch.setattr(jobs.reports, "order_count_total", stopped)
        with pytest.raises(RuntimeError):
            jobs.full_report_batch(spark, folder, out)
    spark.read.parquet(f"{fixture_dir}/prices.parquet").write.mode("append").parquet(f"{folder}/prices.parquet")
    assert items() == 16
    assert list_runs(spark, out) == {1: True, 2: True, 3: True, 4: False, 5: True}


def test_stream_join_counts_pairs_however_late_and_resumes(spark, fixture_dir):
    source, out = tempfile.mkdtemp(prefix="ordercraft-join-src-"), tempfile.mkdtemp(prefix="ordercraft-join-")
    lines, trips = read_table(spark, fixture_dir, "order_lines"), read_table(spark, fixture_dir, "trips")

    def run() -> dict:
        streams = [spark.readStream.schema(t.schema).parquet(f"{source}/{name}/*") for name, t in (("lines", lines), ("trips", trips))]
        streaming.start_delivered_by_product(*streams, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
        return {r.product_id: r.n_items for r in streaming.delivered_so_far(spark, f"{out}/counts").collect()}

    # Order 2 has its lines first, order 1 its trip; the other halves come after a restart, dated a year later.
    lines.where("order_id <> 1").coalesce(1).write.parquet(f"{source}/lines/a")
    trips.where("order_id <> 2").coalesce(1).write.parquet(f"{source}/trips/a")
    assert run() == {2: 1, 3: 1}
    lines.where("order_id = 1").withColumn("order_time", F.lit(None).cast("timestamp_ntz")).coalesce(1).write.parquet(f"{source}/lines/b")
    trips.where("order_id = 2").withColumn("pickup_time", F.lit("2022-01-05 01:05:00")).coalesce(1).write.parquet(f"{source}/trips/b")
    assert run() == {1: 3, 2: 3, 3: 1}
    assert run() == {1: 3, 2: 3, 3: 1}
    # The stream itself remembers which files it has read, and no lines or trips.
    assert not Path(f"{out}/checkpoint/state").exists()


def test_stage_caches_or_stores_under_a_name(spark, fixture_dir):
    from ordercraft.operators.prepare import clean_trips, stage
    trips = clean_trips(read_table(spark, fixture_dir, "trips"))
    cached = stage(trips, "trips_cached")
    assert spark.table("trips_cached").count() == 5
    cached.unpersist()
    root = tempfile.mkdtemp(prefix="ordercraft-stage-") + "/trips"
    stage(trips, "trips_stored", root)
    stored = stage(trips.where(F.col("order_id") < 3), "trips_stored", root)
    assert stored.count() == spark.table("trips_stored").count() == 2
    assert VersionedTable(spark, root, "trips_stored").latest_path().endswith("v=2")


def test_full_batch_on_staged_inputs_matches_raw_reports(spark, data_dir):
    from ordercraft.plans import reports
    from tests.compare import diff_rows
    folder = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="ordercraft-batch-odd-")
    for row in jobs.full_report_batch(spark, folder, out).collect():
        stored = [tuple(r) for r in spark.read.parquet(row.path).collect()]
        direct = [tuple(r) for r in getattr(reports, row.report)(spark, folder).collect()]
        assert not diff_rows(stored, direct), row.report


def test_overdue_orders_follow_late_lines_trips_and_cancellations(spark):
    root = tempfile.mkdtemp(prefix="ordercraft-overdue-")

    def at(clock):
        return dt.datetime.fromisoformat(f"2023-05-01 {clock}")

    quotes = spark.createDataFrame([(1, 30), (2, 20), (3, 10)], SCHEMAS["delivery_quotes"])

    def arrive(lines, trips):
        """Add files to both streams, start the job anew and read the list."""
        spark.createDataFrame(lines, ORDER_LINES).write.mode("append").parquet(f"{root}/lines")
        spark.createDataFrame(trips, SCHEMAS["trips"]).write.mode("append").parquet(f"{root}/trips")
        streaming.start_overdue_orders(
            spark.readStream.schema(ORDER_LINES).parquet(f"{root}/lines"), spark.readStream.schema(SCHEMAS["trips"]).parquet(f"{root}/trips"),
            quotes, f"{root}/store", f"{root}/checkpoint").awaitTermination()
        return sorted(map(tuple, VersionedTable(spark, f"{root}/store/overdue", "overdue_orders").current(streaming.OVERDUE).collect()))

    assert arrive([(1, 7, 1, "", "", at("10:00:00")), (2, 7, 1, "", "", at("12:00:00"))], []) == [(1, at("10:30:00"), None)]
    assert arrive([(3, 8, 1, "", "", at("13:00:00"))],
                  [(1, 1, "2023-05-01 10:20:00", "2km", "5", ""), (2, 1, "2023-05-01 12:30:00", "2km", "5", "")]) == [
        (2, at("12:20:00"), at("12:30:00"))]
    assert arrive([], [(2, 1, "null", "null", "null", "Customer Cancellation")]) == []
