"""What the business keeps of its customers and offers them: privacy clean-up and product suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_inactive_customers(lines: DataFrame, ratings: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Both tables without the personal data of customers whose last order was placed before ``cutoff``.

    Their lines lose the customer id, and ratings of their orders lose the review. All rows and all other values stay,
    so sales figures do not change. Customers without any order time stay as they are. Clearing cleared tables again
    changes nothing. Both tables must come from the same state: once the lines are cleared, nothing tells whose
    reviews have to go.
    """
    inactive = lines.where("customer_id is not null").groupBy("customer_id").agg(F.max("order_time").alias("_last")).where(
        F.col("_last") < F.lit(cutoff).cast("timestamp_ntz")).select("customer_id", F.lit(True).alias("_gone"))
    marked = lines.join(inactive, "customer_id", "left")
    orders = marked.where("_gone").select("order_id", "_gone").distinct()

    def cleared(df: DataFrame, columns: list[str], personal: str) -> DataFrame:
        return df.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == personal else F.col(c) for c in columns])

    return (cleared(marked, lines.columns, "customer_id"),
            cleared(ratings.join(orders, "order_id", "left"), ratings.columns, "review"))


def named_rows_per_order(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """``order_id, n_lines, n_named, n_ratings, n_reviews``: the rows of each order, and how many hold personal data."""
    counts = lines.groupBy("order_id").agg(F.count("*").alias("n_lines"), F.count("customer_id").alias("n_named")).join(
        ratings.groupBy("order_id").agg(F.count("*").alias("n_ratings"), F.count("review").alias("n_reviews")), "order_id", "full")
    return counts.na.fill(0, ["n_lines", "n_named", "n_ratings", "n_reviews"])


def product_recommendations(lines: DataFrame, products: DataFrame, cutoff: str = "2023-10-01", count: int = 5) -> DataFrame:
    """``customer_id, product_id``: for each customer, the best sellers of the menu that it has not ordered yet.

    Only lines placed before ``cutoff`` count, both for what sells and for what a customer knows. Products sell by their
    number of lines; of equal ones the smaller id comes first, and products never sold come last. A customer who knows
    almost the whole menu gets fewer than ``count``.
    """
    known = lines.where(F.col("order_time") < F.lit(cutoff).cast("timestamp_ntz")).groupBy("customer_id", "product_id").agg(
        F.count("*").alias("n"))
    sold = known.groupBy("product_id").agg(F.sum("n").alias("n"))
    # Both lists are bounded by the menu, however many lines or customers there are.
    ranking = products.select("product_id").distinct().join(sold, "product_id", "left").agg(F.sort_array(F.collect_list(
        F.struct((-F.coalesce("n", F.lit(0))).alias("rarity"), "product_id")))["product_id"].alias("ranking"))
    customers = known.where("customer_id is not null").groupBy("customer_id").agg(F.collect_list("product_id").alias("known"))
    # The ranking is a single row.
    return customers.join(F.broadcast(ranking)).select("customer_id", F.explode(
        F.slice(F.array_except("ranking", "known"), 1, count)).alias("product_id"))
