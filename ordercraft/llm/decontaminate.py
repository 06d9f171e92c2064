"""Find benchmark questions in a corpus, also with other numbers, names or units.

Every text becomes a template: numbers, names and units turn into typed
placeholders. Windows of template words meet by hash. Where windows of a
document and a question line up, each value of the question must stand for the same
value throughout, as it does when a question is asked anew with other parameters.
Windows in which it does not are left out, unless they match word for word.
Questions too short for a window, or made of placeholders, are looked for as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.marks import marked, marks_of
from ordercraft.llm.steps import Steps
from ordercraft.llm.words import in_buffers, mix, stretch_hashes, word_hashes

#: Words that count as a unit after a number.
UNITS = """
    % percent cent cents dollar dollars usd euro euros eur pound pounds
    mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometers
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces lb lbs
    ml l litre litres liter liters gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kmh degree degrees
""".split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))

_IS_WORD = np.array([b >= 128 or chr(b).isalnum() or b == ord("%") for b in range(256)])
_AS_WORDS = bytes(b if _IS_WORD[b] else 32 for b in range(256))
_IS_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_IS_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_ENDS_SENTENCE = np.array([b in b".!?:\n" for b in range(256)])


def templates(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of the texts, the value behind each placeholder (0 elsewhere), and where each text starts.

    A word with a digit is a number, and numbers in a row are one. A capital that does not start
    a sentence makes a name; a unit follows a number.
    """
    joined = b"\n".join(texts) + b"\n"
    buffer = np.frombuffer(joined, np.uint8)
    inside = _IS_WORD[buffer]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    words, _ = word_hashes([joined.translate(_AS_WORDS)])
    number = np.add.reduceat(_IS_DIGIT[buffer], starts, dtype=np.int32) > 0
    sentence = np.add.reduceat(_ENDS_SENTENCE[buffer], starts, dtype=np.int32) > 0  # a word and what follows it
    name = _IS_UPPER[buffer[starts]] & ~_IS_UPPER[buffer[starts + 1]] & ~number
    name &= np.concatenate(([False], ~sentence[:-1]))
    unit = np.concatenate(([False], number[:-1])) & np.isin(words, word_hashes([u.encode() for u in UNITS])[0])
    values = np.where(number | name | unit, words, np.uint64(0))
    words = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words)))
    kept = ~(number & np.concatenate(([False], number[:-1])))
    return words[kept], values[kept], np.concatenate(([0], np.searchsorted(starts[kept], text_ends)))


def _windows(size: int, known=None):
    """(id, window, at, values) for windows of `size` template words, at most half of them placeholders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for a, b in in_buffers(np.fromiter(map(len, texts), np.int64, len(texts))):
                words, values, bounds = templates(texts[a:b])
                n = len(words) - size + 1
                if n <= 0:
                    continue
                rolled, slots = np.zeros(n, np.uint64), np.zeros(n, np.int64)
                for k in range(size):
                    rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k]
                    slots += values[k:n + k] != 0
                rolled = mix(rolled).view(np.int64)
                text_of = np.searchsorted(bounds, np.arange(n), "right") - 1
                use = (np.arange(n) + size <= bounds[text_of + 1]) & (2 * slots <= size)
                if known is not None:
                    use &= marked(known.value, rolled)
                at = np.flatnonzero(use)
                held = [values[i:i + size][values[i:i + size] != 0].view(np.int64) for i in at.tolist()]
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array(a + text_of[at])), "window": rolled[at],
                    "at": (at - bounds[text_of[at]]), "values": pa.array(held, pa.list_(pa.int64()))})

    return run


def _sequences(lengths: list[int] | None = None, known=None):
    """(id, sequence, length): each text's words as one sequence, or all its runs of `lengths` words that may be known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for a, b in in_buffers(np.fromiter(map(len, texts), np.int64, len(texts))):
                words, bounds = word_hashes([t.translate(_AS_WORDS) for t in texts[a:b]])
                text_of = np.repeat(np.arange(b - a), np.diff(bounds))
                for length in lengths or [0]:
                    if length:
                        starts = np.flatnonzero(np.arange(len(words)) + length <= bounds[text_of + 1])
                        ends = starts + length
                    else:
                        filled = np.flatnonzero(np.diff(bounds))
                        starts, ends = bounds[filled], bounds[filled + 1]
                    if not len(starts):
                        continue
                    hashes = stretch_hashes(words, starts, ends).view(np.int64)
                    if known is not None:
                        found = marked(known.value, hashes)
                        starts, ends, hashes = starts[found], ends[found], hashes[found]
                    yield pa.RecordBatch.from_pydict({
                        "id": batch.column("id").take(pa.array(a + text_of[starts])), "sequence": hashes, "length": ends - starts})

    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", window_words: int = 8,
                         least_share: float = 0.5) -> DataFrame:
    """The documents that hold benchmark items, verbatim or with other parameters.

    Returns a row for each document and item of which it holds at least
    `least_share`: the two ids, ``n_windows`` (windows of the item found) and
    ``share``. A window counts if it is verbatim, or if each of its values stands for
    the same value of the document wherever the two texts line up. Documents
    without a match have no row. An item without a window, as it has fewer than
    `window_words` words or mostly placeholders, counts as one window and matches where all
    its words follow each other in a document. Null and empty texts and rows without an id
    match nothing. Repeated documents match once, as do repeated items with one id. Other
    columns are ignored.
    """
    steps = Steps(docs.sparkSession, "decontaminate")

    def read(rows: DataFrame, key: str, text: str, reader, columns: str) -> DataFrame:
        chosen = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
        return chosen.mapInArrow(reader, f"id {chosen.schema['id'].dataType.simpleString()}, {columns}")

    def windows(rows: DataFrame, key: str, text: str, known=None) -> DataFrame:
        return read(rows, key, text, _windows(window_words, known), "window long, at long, values array<long>")

    items = steps.keep(windows(benchmark, item_col, item_text_col).select(
        F.col("id").alias("item"), "window", F.col("at").alias("item_at"), F.col("values").alias("item_values")))
    known = docs.sparkSession.sparkContext.broadcast(marks_of(items.select("window")))
    hits = steps.keep(windows(docs, id_col, text_col, known).join(items, "window").withColumn("shift", F.expr("at - item_at")))
    place = ["id", "item", "shift"]
    slots = hits.select(*place, F.explode(F.arrays_zip("item_values", "values")).alias("v")).distinct()
    unclear = slots.groupBy(*place, F.col("v.item_values").alias("value")).count().where("count > 1").groupBy(*place).agg(
        F.collect_set("value").alias("unclear"))
    clear = hits.join(unclear, place, "left").where(
        "unclear is null or values = item_values or not arrays_overlap(item_values, unclear)")
    sizes = items.groupBy("item").agg(F.count_distinct("item_at").alias("size"))
    found = clear.groupBy("id", "item").agg(F.count_distinct("item_at").alias("n_windows"))
    matches = found.join(sizes, "item").withColumn("share", F.col("n_windows") / F.col("size")).where(
        F.col("share") >= least_share).select("id", "item", "n_windows", "share")

    whole = steps.keep(read(benchmark, item_col, item_text_col, _sequences(), "sequence long, length long")
                       .withColumnRenamed("id", "item").join(items.select("item"), "item", "left_anti").distinct())
    lengths = sorted(row["length"] for row in whole.select("length").distinct().collect())
    if lengths:
        known = docs.sparkSession.sparkContext.broadcast(marks_of(whole.select("sequence")))
        held = read(docs, id_col, text_col, _sequences(lengths, known), "sequence long, length long").distinct()
        matches = matches.union(held.join(whole, ["sequence", "length"]).select("id", "item").distinct().select(
            "id", "item", F.lit(1).cast("long"), F.lit(1.0)))
    return matches.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_windows", "share")
