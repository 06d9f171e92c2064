"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +-1. The letters of a trigram are bound into
one vector by multiplying their vectors, each permuted by its place, and a text
is the bundle (sum) of its trigrams' vectors. A language's prototype bundles
its texts, and a text has the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.labelled import bounded_sample, held_out
from ordercraft.llm.words import in_buffers

DIMENSIONS = 1024
UNKNOWN = "und"
_BATCH_CHARS, _BATCH_TEXTS = 400_000, 256
_KNOWN_TRIGRAMS = 1 << 15  # trigram vectors that a task keeps
_AT_ONCE = 1 << 14  # different trigrams that are bundled at once
_PLACES = 256  # dimensions that are bundled at once
_SPACE = 32


def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


class TrigramVectors:
    """Vectors of the trigrams seen so far, as rows of one matrix with a byte for each +-1."""

    def __init__(self):
        self.is_letter = letter_table()
        self.letters: dict[int, np.ndarray] = {}
        self.forget()

    def forget(self) -> None:
        self.keys, self.rows = np.zeros(0, np.int64), np.zeros((0, DIMENSIONS), np.int8)

    def _bound(self, key: int) -> np.ndarray:
        vector = np.ones(DIMENSIONS, np.int8)
        for place in range(3):
            code = key >> (21 * place) & 0x1FFFFF
            if code not in self.letters:
                self.letters[code] = letter_vector(code)
            vector *= np.roll(self.letters[code], place)
        return vector

    def matrix(self, keys: np.ndarray) -> np.ndarray:
        """One row of +-1 per key of a sorted array of distinct keys."""
        new = np.setdiff1d(keys, self.keys, assume_unique=True)
        if len(new):
            if len(self.keys) + len(new) > _KNOWN_TRIGRAMS:
                self.forget()
                new = keys
            rows = np.empty((len(self.keys) + len(new), DIMENSIONS), np.int8)
            rows[:len(self.keys)] = self.rows
            for i, key in enumerate(new.tolist(), len(self.keys)):
                rows[i] = self._bound(key)
            self.keys, self.rows = np.concatenate([self.keys, new]), rows
            order = np.argsort(self.keys)
            self.keys, self.rows = self.keys[order], self.rows[order]
        return self.rows if len(keys) == len(self.keys) else self.rows[np.searchsorted(self.keys, keys)]

    def bundles(self, texts: list[str]) -> np.ndarray:
        """A unit vector per text; zero if the text has no letter."""
        found = [np.zeros((0, DIMENSIONS), np.float32)]
        for first, last in in_buffers(np.fromiter(map(len, texts), np.int64, len(texts)), _BATCH_CHARS, _BATCH_TEXTS):
            some = texts[first:last]
            codes = np.frombuffer(" \n ".join(["", *some, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            # A text ends where a line feed stands alone; those inside texts were made spaces before.
            text_of = np.cumsum(codes == 10) - 1
            codes = np.where(self.is_letter[codes], codes, _SPACE)
            kept = (codes != _SPACE) | np.concatenate(([True], codes[:-1] != _SPACE))
            codes, text_of = codes[kept].astype(np.int64), text_of[kept]
            keys = codes[:-2] | codes[1:-1] << 21 | codes[2:] << 42
            own = codes[1:-1] != _SPACE  # blanks part texts, so a trigram is of the text of its middle letter
            distinct, at = np.unique(keys[own], return_inverse=True)
            texts_at, bundle = text_of[1:-1][own], np.zeros((len(some), DIMENSIONS), np.float32)
            for start in range(0, len(distinct), _AT_ONCE):
                part = distinct[start:start + _AT_ONCE]
                inside = (at >= start) & (at < start + len(part))
                counts = np.bincount(texts_at[inside] * len(part) + at[inside] - start, minlength=len(some) * len(part))
                roots, vectors = np.sqrt(counts, dtype=np.float32).reshape(len(some), len(part)), self.matrix(part)
                del counts
                for place in range(0, DIMENSIONS, _PLACES):
                    bundle[:, place:place + _PLACES] += roots @ vectors[:, place:place + _PLACES].astype(np.float32)
            found.append(bundle)
        bundles = np.concatenate(found)
        return bundles / np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-9)


def _bundles(trigrams: TrigramVectors, batch: pa.RecordBatch) -> np.ndarray:
    """A unit vector per row; only the texts that are bundled together are Python strings at a time."""
    found, texts = [np.zeros((0, DIMENSIONS), np.float32)], batch.column("text")
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    for first, last in in_buffers(sizes, _BATCH_CHARS, _BATCH_TEXTS):
        found.append(trigrams.bundles([(t or "").replace("\n", " ") for t in texts.slice(first, last - first).to_pylist()]))
    return np.concatenate(found)


def _language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trigrams, sums = TrigramVectors(), {}
    for batch in batches:
        bundles = _bundles(trigrams, batch)
        languages = np.array(batch.column("language").to_pylist(), object)
        for language in set(languages.tolist()):
            sums[language] = sums.get(language, 0) + bundles[languages == language].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_pydict({"language": pa.array(list(sums), pa.string()),
                                      "total": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))})


def language_prototypes(docs: DataFrame, id_col: str, text_col: str, language_col: str,
                        rows_per_language: int) -> tuple[list[str], np.ndarray]:
    """The languages found, in order, and the unit vector of each."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(language_col).alias("language")).where("language is not null and text is not null")
    parts = bounded_sample(known, "id", "language", rows_per_language).select("text", "language").mapInArrow(
        _language_sums, "language string, total array<double>")
    totals = parts.select("language", F.posexplode("total").alias("at", "value")).groupBy("language", "at").agg(
        F.sum("value").alias("value")).toPandas()
    if not len(totals):
        return [], np.zeros((0, DIMENSIONS), np.float32)
    table = totals.pivot(index="language", columns="at", values="value").sort_index()
    prototypes = table.to_numpy(np.float64)
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return table.index.tolist(), (prototypes / np.maximum(norms, 1e-9)).astype(np.float32)


def _nearest(languages: list[str], prototypes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams = TrigramVectors()
        for batch in batches:
            bundles = _bundles(trigrams, batch)
            predicted, score = np.full(len(bundles), UNKNOWN, object), np.zeros(len(bundles))
            lettered = bundles.any(axis=1)
            if languages and lettered.any():
                cosines = bundles[lettered] @ prototypes.T
                predicted[lettered] = np.array(languages, object)[cosines.argmax(axis=1)]
                score[lettered] = np.clip(cosines.max(axis=1), 0, 1)
            fields = dict(zip(batch.schema.names, batch.columns))
            del fields["text"]
            yield pa.RecordBatch.from_pydict(fields | {"lang_pred": pa.array(predicted, pa.string()), "score": score})

    return run


def identify_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                      rows_per_language: int = 2000) -> DataFrame:
    """Predict the language of every text from profiles of the labelled ones.

    Prototypes are learnt from about `rows_per_language` texts of each language in
    `language_col`, never from held-out rows (see `labelled.held_out`). A
    prediction uses the text alone, all of it.

    Returns one row per input row: the id, ``held_out``, ``lang_pred`` and
    ``score``, the cosine with the prototype from 0 to 1. A text that is null or has no letter
    is ``und`` with score 0, as is every text if no row is labelled. Rows that
    repeat an id are predicted each by its own text. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    languages, prototypes = language_prototypes(rows.where(~held_out("id")), "id", "text", "language", rows_per_language)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text").mapInArrow(
        _nearest(languages, prototypes), f"id {kind}, lang_pred string, score double").select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "lang_pred", "score")
