"""Estimates against brute-force exact answers, and learned models against their accuracy targets."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordercraft.functions.timecols import lead_minutes
from ordercraft.operators import models, prepare
from ordercraft.plans import learned, reports
from ordercraft.sources import Tables


def test_approx_customer_count_within_5_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    exact = reports.customer_count(spark, folder).first()[0]
    estimate = reports.approx_customer_count(spark, folder).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_lead_percentiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = Tables(spark, folder)
    points = (prepare.delivered_line_groups(t.order_lines, t.trips, ["order_time"], ["courier_id", "pickup_time"])
              .where(F.col("order_time").isNotNull())
              .select("order_id", "courier_id", "order_time", "pickup_time").distinct()
              .select("courier_id", lead_minutes("order_time", "pickup_time").alias("lead")))
    leads: dict = {}
    for r in points.collect():
        leads.setdefault(r.courier_id, []).append(r.lead)
    for r in reports.approx_lead_percentiles(spark, folder).collect():
        values = sorted(leads[r.courier_id])
        n = len(values)
        assert r.n_orders == n
        for q, v in ((0.5, r.p50_min), (0.9, r.p90_min)):
            below = sum(x < v for x in values)
            upto = sum(x <= v for x in values)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_approx_top_customers_matches_exact_counts(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines = Tables(spark, folder).order_lines.where(F.col("customer_id").isNotNull())
    exact = sorted(((r[1], r[0]) for r in lines.groupBy("customer_id").count().collect()), reverse=True)
    got = {r.customer_id: r.n_items for r in reports.approx_top_customers(spark, folder).collect()}
    assert len(got) == 10
    eleventh = exact[10][0]
    for count, customer in exact:
        if count > eleventh:
            assert got[customer] == count


def test_duration_model_beats_median(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = Tables(spark, folder)
    delivered = prepare.delivered_trip_rows(t.trips)
    cut = F.lit("2023-10-01").cast("timestamp_ntz")
    median = delivered.where(F.col("pickup_time") < cut).agg(F.median("duration_min")).first()[0]
    test = delivered.where(F.col("pickup_time") >= cut).select("order_id", "pickup_time", "duration_min")
    predicted = learned.duration_model(spark, folder)
    assert predicted.count() == test.count()
    assert predicted.where(F.col("predicted_min") < 0).count() == 0
    scored = predicted.join(test.distinct(), ["order_id", "pickup_time"])
    errors = scored.agg(F.avg(F.abs(F.col("predicted_min") - F.col("duration_min"))),
                        F.avg(F.abs(F.lit(median) - F.col("duration_min")))).first()
    assert errors[0] <= 0.75 * errors[1]


def test_low_rating_model_ranks_low_ratings_first(spark, data_dir):
    scored = learned.low_rating_model(spark, f"{data_dir}/sf0.01").withColumn(
        "label", (F.col("rating") <= 2).cast("double"))
    assert scored.where((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(scored)
    assert auc >= 0.65


def test_customer_segments_cover_every_customer_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    segments = learned.customer_segments(spark, folder)
    customers = reports.customer_summary(spark, folder).count()
    assert segments.count() == customers == segments.select("customer_id").distinct().count()
    assert segments.select("segment").distinct().count() == 4


def test_churn_model_ranks_lost_customers_first_and_ignores_later_rows(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    cut = F.lit("2023-10-01").cast("timestamp_ntz")
    scored = learned.churn_model(spark, f"{data_dir}/sf0.01").persist()
    known = t.order_lines.where((F.col("order_time") < cut) & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    assert scored.count() == known.count() == scored.join(known, "customer_id").count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_churn", labelCol="label").evaluate(
        scored.withColumn("label", F.col("churned").cast("double")))
    assert auc >= 0.55
    earlier = models.churn_model(t.order_lines.where(F.col("order_time") < cut), t.trips, t.ratings.where(F.col("rated_at") < cut))
    assert earlier.where(~F.col("churned")).count() == 0
    assert earlier.select("customer_id", F.col("p_churn").alias("p")).join(scored, "customer_id").where("abs(p - p_churn) > 1e-6").count() == 0
