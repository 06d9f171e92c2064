"""Text quality with a factorisation machine.

A document's features are its hashed words, statistics of its structure and its
metadata. The model weighs each feature and, through a short factor per
feature, each pair of features. The sum over all pairs needs only one pass over the
features: half of (sum of x v)**2 - sum of (x v)**2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.labelled import bounded_sample, held_out
from ordercraft.llm.words import in_buffers, word_hashes

WORD_BUCKETS = 1 << 13
FACTORS = 8
_AT_ONCE = 128  # documents in one feature matrix

#: Kinds of bytes whose shares describe a text's structure.
_KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, 9), "line": (10,),
    "sentence": b".,;:?'\"-", "exclamation": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~()", "other": range(128, 256),
}
_KIND_OF_BYTE = np.zeros((256, len(_KINDS)))
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND_OF_BYTE[list(_bytes), _i] = 1
N_STRUCTURE = len(_KINDS) + 6


def features(texts: list[bytes], metadata: np.ndarray) -> np.ndarray:
    """One row per text: structure statistics, metadata, then word buckets whose squares sum to 1."""
    n_other = N_STRUCTURE + metadata.shape[1]
    out = np.zeros((len(texts), n_other + WORD_BUCKETS), np.float32)
    for first, last in in_buffers(np.fromiter(map(len, texts), np.int64, len(texts))):
        hashes, at = word_hashes(texts[first:last])
        for row, a, b in zip(range(first, last), at[:-1].tolist(), at[1:].tolist()):
            text, words = texts[row], hashes[a:b]
            bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            size, n_words = max(1, len(text)), max(1, b - a)
            distinct = np.unique(words)
            repeats = np.count_nonzero(words[1:] == words[:-1]) / n_words
            counts = np.bincount((words >> np.uint64(51)).astype(np.int64), minlength=WORD_BUCKETS)
            out[row, :len(_KINDS)] = np.sqrt(bytes_of @ _KIND_OF_BYTE / size)
            out[row, len(_KINDS):N_STRUCTURE] = (
                1, np.log1p(size) / 10, np.log1p(size / n_words) / 3, len(distinct) / n_words, np.sqrt(repeats),
                np.log1p(n_words / (1 + bytes_of[10])) / 5)
            weights = np.sqrt(counts, dtype=np.float32)
            out[row, n_other:] = weights / max(1.0, np.sqrt(counts.sum()))
    out[:, N_STRUCTURE:n_other] = np.log1p(np.maximum(np.nan_to_num(metadata), 0)) / 10
    return out


class FactorisationMachine:
    """Weights and factors of all features; scores are probabilities of label 1."""

    def __init__(self, n_features: int, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros(n_features, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (n_features, FACTORS)).astype(np.float32)

    def score(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.factors
        pairs = 0.5 * ((sums**2).sum(axis=1) - (x**2) @ (self.factors**2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))

    def fit(self, x: np.ndarray, label: np.ndarray, rounds: int = 12, batch: int = 128, rate: float = 0.02,
            decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
        """Minimise the log loss, in which both labels weigh the same, by Adam."""
        share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        shuffled, step = np.random.default_rng(seed), 0
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1, np.float32), self.weights, self.factors)]
        for _ in range(rounds):
            order = shuffled.permutation(len(label))
            for k in range(0, len(order), batch):
                some, step = order[k:k + batch], step + 1
                rows = x[some]
                error = (weight[some] * (self.score(rows) - label[some]) / len(some)).astype(np.float32)
                by_row = error[:, None] * (rows @ self.factors)
                gradients = (error.sum(keepdims=True), rows.T @ error + decay * self.weights,
                             rows.T @ by_row - self.factors * ((rows**2).T @ error)[:, None] + decay * self.factors)
                changes = []
                for gradient, (mean, square) in zip(gradients, moments):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient**2 - square)
                    changes.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
                self.bias -= float(changes[0][0])
                self.weights -= changes[1]
                self.factors -= changes[2]
        return self


def _inputs(batch: pa.RecordBatch, first: int, last: int) -> np.ndarray:
    texts = [t or b"" for t in batch.column("text").slice(first, last - first).cast(pa.binary()).to_pylist()]
    metadata = np.array(batch.column("metadata").slice(first, last - first).to_pylist(), np.float64)
    return features(texts, metadata.reshape(len(texts), -1))


def _scores(model: FactorisationMachine | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            for k in range(0, batch.num_rows if model else 0, _AT_ONCE):
                last = min(k + _AT_ONCE, batch.num_rows)
                scores[k:last] = model.score(_inputs(batch, k, last))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", metadata_cols: tuple[str, ...] = ("n_chars",),
                  rows_per_label: int = 2000, threshold: float = 0.7) -> DataFrame:
    """Score every text's quality by a model of the labelled ones.

    The model learns from about `rows_per_label` labelled rows of each label,
    never from held-out ones (see `labelled.held_out`). `metadata_cols` are
    counts that describe a document; a null counts as 0.

    Returns one row per input row: the id, ``held_out``, ``score`` from 0 to 1
    (higher: label 1 is likelier) and ``predicted``, 1 from `threshold` on. A
    null text scores like an empty one. If the labels hold fewer than two
    kinds, every score is 0.5. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.array(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in metadata_cols]).alias("metadata"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)").where(~held_out("id"))
    chosen = bounded_sample(known, "id", "label", rows_per_label)
    sample = rows.join(F.broadcast(chosen), "id").toArrow()  # of bounded size
    model = None
    if sample.num_rows and len(set(sample.column("label").to_pylist())) == 2:
        order = np.argsort(sample.column("id").to_numpy(), kind="stable")
        sample = sample.take(order).combine_chunks()
        batch = sample.to_batches()[0]
        x = _inputs(batch, 0, batch.num_rows)
        model = FactorisationMachine(x.shape[1]).fit(x, batch.column("label").to_numpy().astype(np.float32))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scores(model), f"id {kind}, score double").select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
