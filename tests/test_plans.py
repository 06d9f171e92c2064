"""Physical plans: no Python evaluation or Cartesian products, and pruned, filtered scans."""

from __future__ import annotations

import re

import pytest

from ordercraft.plans import learned, reports

REPORTS = ["delivered_by_product", "largest_orders", "change_split", "pickup_lead_by_courier", "trip_speed",
           "line_labels", "line_components", "component_usage", "component_usage_net", "revenue_with_extras",
           "net_revenue", "customer_summary", "courier_scorecard", "product_pair_counts", "with_record_id",
           "delivery_report_minute_field", "raw_quality_report", "approx_lead_percentiles"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm(spark, data_dir, name):
    plan = plan_text(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_text(reports.delivered_by_product(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    hours = plan_text(reports.volume_by_hour(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in hours


def test_numbering_does_not_hold_all_lines_before_their_shuffle(spark, data_dir):
    df = reports.with_record_id(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert "Window" in final and not re.search(r"Aggregate\(keys=\[[^]]*order_time", final)


def test_references_meet_by_their_ids(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = re.findall(r"SortMergeJoin \[([^]]*)\]", plan_text(reports.broken_references(spark, f"{data_dir}/sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert joins and all(re.search(r"\bid#", keys) for keys in joins)


@pytest.mark.parametrize("name", ["customer_invoices", "component_usage_delivered"])
def test_orders_are_told_delivered_without_gathering_trips(spark, data_dir, name):
    assert not re.search(r"Aggregate\(keys=\[[^]]*courier_id", plan_text(getattr(reports, name)(spark, f"{data_dir}/sf0.001")))


@pytest.mark.parametrize("name", ["customer_segments", "low_rating_model"])
def test_models_work_out_their_examples_once(spark, data_dir, name):
    """What they return is based on stored examples, not on the order lines again."""
    assert "order_lines.parquet" not in plan_text(getattr(learned, name)(spark, f"{data_dir}/sf0.01"))
