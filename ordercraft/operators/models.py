"""Learned reports: delivery minutes, low-rating risk and customer segments (Spark ML).

Features are built with DataFrame expressions and the models train with Spark
ML's distributed estimators, so training scales with the cluster like any
other aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.timecols import lead_minutes
from ordercraft.operators.prepare import clean_trips, delivered_trip_rows, list_column
from ordercraft.operators.reports import customer_summary
from ordercraft.sources.storage import store_once


def _order_features(lines: DataFrame) -> DataFrame:
    """Per order: item count, changed items and the earliest order time."""
    changed = (F.size(list_column(lines, "exclusions")) > 0) | (F.size(list_column(lines, "extras")) > 0)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(changed).alias("n_changed"),
        F.min("order_time").alias("order_time"))


def _trip_features(trips_with_orders: DataFrame) -> DataFrame:
    lead = lead_minutes("order_time", "pickup_time")
    return trips_with_orders.withColumns({
        "f_distance": F.col("distance_km").cast("double"),
        "f_hour": F.hour("pickup_time").cast("double"),
        "f_weekday": F.dayofweek("pickup_time").cast("double"),
        "f_items": F.coalesce(F.col("n_items"), F.lit(0)).cast("double"),
        "f_lead": F.coalesce(lead, F.lit(0)).cast("double"),
        "f_has_lines": F.col("n_items").isNotNull().cast("double"),
    })


TRIP_FEATURES = ["f_distance", "f_hour", "f_weekday", "f_items", "f_lead", "f_has_lines"]


def duration_model(trips: DataFrame, lines: DataFrame, cutoff: str = "2023-10-01") -> DataFrame:
    """``order_id, pickup_time, predicted_min`` for delivered trips picked up on or after ``cutoff``.

    A least-squares fit of minutes on distance, pickup hour and weekday, order
    size and pickup lead over the trips before ``cutoff``; the normal-equation
    solver needs one distributed pass over the training rows.
    """
    rows = _trip_features(delivered_trip_rows(trips).join(_order_features(lines), "order_id", "left"))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = rows.where(F.col("pickup_time") < cut).withColumn("label", F.col("duration_min").cast("double"))
    test = rows.where(F.col("pickup_time") >= cut)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=TRIP_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0),
    ]).fit(train)
    return model.transform(test).select(
        "order_id", "pickup_time", F.greatest(F.lit(0.0), F.col("prediction")).alias("predicted_min"))


def low_rating_model(ratings: DataFrame, trips: DataFrame, lines: DataFrame, cutoff: str = "2023-10-01") -> DataFrame:
    """``order_id, rating, p_low``: probability that a delivered order is rated 1 or 2.

    Examples are distinct valid (order, rating) pairs of delivered orders with
    lines; orders placed before ``cutoff`` train a logistic regression on
    delivery time, distance, speed, lead and order size, later ones are scored.
    """
    per_trip = _trip_features(delivered_trip_rows(trips).join(_order_features(lines), "order_id"))
    per_order = per_trip.groupBy("order_id").agg(
        F.first("order_time").alias("order_time"),
        F.avg(F.col("duration_min").cast("double")).alias("f_duration"),
        F.avg("f_distance").alias("f_distance"), F.avg("f_lead").alias("f_lead"),
        F.avg("f_items").alias("f_items"), F.avg("f_hour").alias("f_hour"),
        F.avg(F.when(F.col("duration_min") > 0, F.col("f_distance") * 60 / F.col("duration_min"))
              ).alias("f_speed_raw"))
    per_order = per_order.withColumn("f_speed", F.coalesce("f_speed_raw", F.lit(0.0)))
    examples = store_once(ratings.where(F.col("rating").between(1, 5)).select("order_id", "rating").distinct()
                          .join(per_order, "order_id")
                          .withColumn("label", (F.col("rating") <= 2).cast("double")), "low_rating_model")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    features = ["f_duration", "f_distance", "f_lead", "f_items", "f_hour", "f_speed"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(examples.where(F.col("order_time") < cut))
    scored = model.transform(examples.where(F.col("order_time") >= cut))
    return scored.select("order_id", "rating", vector_to_array("probability")[1].alias("p_low"))


def customer_segments(lines: DataFrame, trips: DataFrame, prices: DataFrame, k: int = 4, seed: int = 11,
                      iterations: int = 50) -> DataFrame:
    """``customer_id, segment`` and the behaviour features k-means clustered them on:
    orders placed, items per order, share of changed items and delivered spend
    (log-scaled and standardised). K-means iterates until the centres move less
    than its tolerance; where ``iterations`` do not suffice, it starts again with four times as many."""
    profile = store_once(customer_summary(lines, trips, prices).select(
        "customer_id",
        F.col("n_orders").cast("double").alias("orders"),
        (F.col("n_items") / F.col("n_orders")).alias("items_per_order"),
        F.coalesce(F.try_divide(F.col("n_changed"), F.col("n_delivered")), F.lit(0.0)).alias("change_share"),
        F.col("revenue").cast("double").alias("spend")), "customer_segments")
    features = profile.withColumns({
        "f_orders": F.log1p("orders"), "f_basket": F.log1p("items_per_order"),
        "f_change": F.col("change_share"), "f_spend": F.log1p("spend")})
    scaled = Pipeline(stages=[
        VectorAssembler(inputCols=["f_orders", "f_basket", "f_change", "f_spend"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]).fit(features).transform(features)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, tol=1e-4)
    model = kmeans.setMaxIter(iterations).fit(scaled)
    while model.summary.numIter >= iterations:
        iterations *= 4
        model = kmeans.setMaxIter(iterations).fit(scaled)
    return model.transform(scaled).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "orders", "items_per_order",
        "change_share", "spend")


CHURN_FEATURES = ["f_idle", "f_age", "f_orders", "f_recent", "f_items", "f_pace", "f_cancelled", "f_rating", "f_rated"]


def _customer_history(lines: DataFrame, trips: DataFrame, ratings: DataFrame, until: str) -> DataFrame:
    """One row per customer with features of the orders placed, and ratings given, before ``until``."""
    end = F.lit(until).cast("timestamp_ntz")
    orders = lines.where((F.col("order_time") < end) & F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.min("order_time").alias("_time"))
    cancelled = clean_trips(trips).groupBy("order_id").agg(F.max(F.col("cancellation").isNotNull().cast("int")).alias("_cancelled"))
    rated = ratings.where(F.col("rating").between(1, 5) & (F.col("rated_at") < end)).groupBy("order_id").agg(F.avg("rating").alias("_rating"))
    days = F.date_diff(end.cast("date"), F.col("_time").cast("date"))
    history = orders.join(cancelled, "order_id", "left").join(rated, "order_id", "left").withColumn("_days", days).groupBy("customer_id").agg(
        F.min("_days").alias("_idle"), F.max("_days").alias("_age"), F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col("_days") <= 90).alias("_recent"), F.avg("_items").alias("_items"),
        F.avg(F.coalesce("_cancelled", F.lit(0))).alias("f_cancelled"), F.avg("_rating").alias("_rating"))
    return history.select(
        "customer_id", F.log1p("_idle").alias("f_idle"), F.log1p("_age").alias("f_age"), F.log1p("_orders").alias("f_orders"),
        F.log1p("_recent").alias("f_recent"), F.log1p("_items").alias("f_items"),
        F.log1p(F.col("_idle") * F.col("_orders") / (F.col("_age") + 1)).alias("f_pace"),  # idle time in usual gaps between orders
        "f_cancelled", F.coalesce("_rating", F.lit(0.0)).alias("f_rating"), F.col("_rating").isNotNull().cast("double").alias("f_rated"))


def churn_model(lines: DataFrame, trips: DataFrame, ratings: DataFrame, cutoff: str = "2023-10-01",
                train_until: str = "2023-07-01") -> DataFrame:
    """``customer_id, churned, p_churn``: how likely each customer with an order before ``cutoff`` orders nothing more.

    A logistic regression learns from the customers known at ``train_until`` which of them ordered nothing until
    ``cutoff``, and is applied to all customers as they stand at ``cutoff``. Later rows only decide ``churned``. If all
    or none of the customers it learns from stopped, every customer has that share.
    """
    def ordered(since: str, before: str | None = None) -> DataFrame:
        placed = lines.where(F.col("order_time") >= F.lit(since).cast("timestamp_ntz"))
        placed = placed.where(F.col("order_time") < F.lit(before).cast("timestamp_ntz")) if before else placed
        return placed.select("customer_id").distinct().withColumn("_again", F.lit(True))

    train = _customer_history(lines, trips, ratings, train_until).join(ordered(train_until, cutoff), "customer_id", "left").withColumn(
        "label", F.col("_again").isNull().cast("double"))
    customers = _customer_history(lines, trips, ratings, cutoff).join(ordered(cutoff), "customer_id", "left")
    churned = F.col("_again").isNull().alias("churned")
    share = train.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return customers.select("customer_id", churned, F.lit(0.5 if share is None else share).alias("p_churn"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]).fit(train)
    return model.transform(customers).select("customer_id", churned, vector_to_array("probability")[1].alias("p_churn"))
