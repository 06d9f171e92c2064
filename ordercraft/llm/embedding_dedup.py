"""Near-duplicate embeddings by tiles of quantised products with exact error bounds.

Vectors of one label are dealt into blocks of bounded size, and each pair of
blocks is one tile: a task of its own that multiplies the vectors as 8-bit integers.
The rounding error of every vector is known, so the product tells for most pairs
whether they link; only pairs for which the error leaves it open are computed again
in double precision. A tile returns one row per vector, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.components import connected_components
from ordercraft.llm.steps import Steps

RECOMPUTED_AT_ONCE = 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as integers within +-127: the integers, their scale, the norm of what they stand for and of the error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    stands_for = whole * scale[:, None]
    return whole, scale, np.linalg.norm(stands_for, axis=1), np.linalg.norm(unit - stands_for, axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors have a cosine of `threshold` or more, as a matrix of booleans.

    With u = p + e and v = q + f, where p and q are the quantised vectors,
    u.v = p.q + p.f + e.v, so the error is at most |p||f| + |e|.
    """
    a, a_scale, a_norm, a_error = quantise(left)
    b, b_scale, _, b_error = quantise(right)
    # Sums of int8 products are exact in single precision up to 2**24.
    exact = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64
    product = (a.astype(exact) @ b.T.astype(exact)) * a_scale[:, None] * b_scale
    error = a_norm[:, None] * b_error + a_error[:, None] + 1e-12
    linked = product - error >= threshold
    i, j = np.nonzero(~linked & (product + error >= threshold))
    for k in range(0, len(i), RECOMPUTED_AT_ONCE):
        at = slice(k, k + RECOMPUTED_AT_ONCE)
        linked[i[at], j[at]] = np.einsum("nd,nd->n", left[i[at]], right[j[at]]) >= threshold
    return linked


def _least_in_reach(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id that each vector reaches by the links of a square matrix."""
    i, j = np.nonzero(linked)
    rows, first = np.unique(i, return_index=True)
    least = ids.copy()
    while len(i):
        new = least.copy()
        new[rows] = np.minimum(least[rows], np.minimum.reduceat(least[j], first))
        if (new == least).all():
            break
        least = new
    return least


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        block = table.column("block").to_numpy()
        vectors = np.array(table.column("vector").to_pylist(), np.float64)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        first = np.flatnonzero(block == block.min())
        second = np.flatnonzero(block != block.min())
        whole_block = table.column("i")[0] == table.column("j")[0]
        if whole_block:
            linked = linked_pairs(unit, unit, threshold)
            np.fill_diagonal(linked, False)
            linked |= linked.T
            order = np.arange(len(ids))
        else:
            order = np.concatenate([first, second])
            linked = np.zeros((len(ids), len(ids)), bool)
            if len(first) and len(second):
                across = linked_pairs(unit[first], unit[second], threshold)
                linked[: len(first), len(first):] = across
                linked[len(first):, : len(first)] = across.T
        count = linked.sum(axis=1)
        has = count > 0
        root = _least_in_reach(linked, ids[order])
        return pa.table({"id": ids[order][has], "links": count[has].astype(np.int64), "root": root[has]})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.98, block_rows: int = 2048) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `threshold`.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (least id reachable by links) and ``kept`` (the
    id is that least one). Vectors that are null, empty, zero or hold null, NaN or
    infinite components, and rows without a label or id, link with nothing; so
    do vectors of different lengths. Rows that repeat an id are vectors of their own, and each
    shows the sum of the id's links. Other columns are ignored.
    """
    steps = Steps(vectors.sparkSession, "embedding-dedup")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and label is not null and size(vector) > 0").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).where(
        F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))
    blocks = usable.groupBy("label", "length").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = usable.join(blocks, ["label", "length"]).withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    tiles = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "label", "length", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "id", "vector")
    found = steps.keep(tiles.groupBy("label", "length", "i", "j").applyInArrow(
        _tile(threshold), "id long, links long, root long"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), steps)
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    return (rows.select("id").join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept")))
