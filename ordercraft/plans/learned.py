"""Model jobs: learn from earlier data of ``folder``; the later part only serves to judge them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators import customers, models
from ordercraft.sources import Tables


def duration_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.duration_model(t.trips, t.order_lines)


def low_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.low_rating_model(t.ratings, t.trips, t.order_lines)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.customer_segments(t.order_lines, t.trips, t.prices)


def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.churn_model(t.order_lines, t.trips, t.ratings)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.product_recommendations(t.order_lines, t.products)
