"""Which rows a model may learn from, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose crc32 of the id leaves this remainder are held out of all training.
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(id_col: str) -> Column:
    """True for the quarter of the rows that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, class_col: str, rows_per_class: int) -> DataFrame:
    """About `rows_per_class` rows of each class, or all if there are fewer, chosen by a hash of the id."""
    shares = rows.groupBy(class_col).agg((F.lit(float(rows_per_class)) / F.count("*")).alias("share"))
    return rows.join(F.broadcast(shares), class_col).where(
        F.expr(f"pmod(xxhash64({id_col}, 7), 1000000) < 1000000 * share")).drop("share")


def sample_texts(rows: DataFrame, id_col: str, text_col: str, most: int, longest: int = 1 << 18) -> list[str]:
    """At most `most` texts of up to `longest` characters, of different ids chosen by a hash, in a fixed order.

    Ids are chosen first, so that only the chosen texts are read into memory. An id that repeats gives one text.
    """
    short = rows.where(F.length(text_col) <= longest).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = short.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most)
    return sorted(row["text"] for row in short.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text")).collect())
