"""Documents whose sets of word n-grams overlap: an exact Jaccard join that keeps groups whole.

Two documents with a Jaccard similarity of at least t share one of the first
n - ceil(t n) + 1 shingles of their sets, whatever fixed order the shingles
have: their prefixes. With rare shingles first, texts that only share a common
passage rarely meet. The join collapses documents with equal sets, then sets with
equal prefixes and sizes, and drops what is too small for its lists once per group.
Then it expands the groups, compares their members by size and by the position of
the shared shingle, and verifies the pairs that are left.

Hundreds of near copies of one text all meet in the same lists. Instead of
all their pairs, each is first compared with the one member of its list that
has the fewest rarer shingles, the copy nearest to what all have in common. Pairs
are formed in full only between what is then still unconnected, so no link between
different components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.components import connect_lists
from ordercraft.llm.marks import marked, marks_of
from ordercraft.llm.steps import Steps
from ordercraft.llm.words import parts_of, shingle_sets

#: Shingles counted in memory before their counts are sent on.
COUNTED_AT_ONCE = 1_500_000
#: Bits that mark shingles of more than one document. If most are set, more shingles are compared than need be.
REPEATED_BITS = 27
#: The most shingles whose counts set the order; the others count as equally rare.
MOST_RANKED = 1 << 19
LEAST_RANKED_COUNT = 10


def _column(batch: pa.RecordBatch, name: str) -> list[bytes]:
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def _shingle_counts(size: int, slice_bits: int):
    """Counts of documents by shingle, as arrays of the 32 bits that follow the `slice_bits` leading ones."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(sets) >> np.uint64(32 - slice_bits), return_counts=True)
        slices = (keys >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(slices, np.arange((1 << slice_bits) + 1))
        filled = np.flatnonzero(np.diff(cuts)).tolist()
        low, counts = keys.astype(np.uint32), counts.astype(np.uint32)
        return pa.RecordBatch.from_pydict({
            "slice": pa.array(filled, pa.int32()),
            "keys": pa.array([low[cuts[s]:cuts[s + 1]].tobytes() for s in filled], pa.binary()),
            "counts": pa.array([counts[cuts[s]:cuts[s + 1]].tobytes() for s in filled], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in (part for whole in batches for part in parts_of(whole, "text")):
            for found in shingle_sets(_column(batch, "text"), size):
                sets.append(found)
                held += len(found)
                if held >= COUNTED_AT_ONCE:
                    yield counted(sets)
                    sets, held = [], 0
        if held:
            yield counted(sets)

    return run


def _slice_totals(slice_bits: int):
    """For one slice of the shingles: the most frequent with their counts, and bits marking all that repeat."""
    ranked, bits = MOST_RANKED >> slice_bits, REPEATED_BITS - slice_bits

    def run(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("keys").to_pylist()])
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        marks = np.zeros(1 << bits, np.uint8)
        marks[keys[counts > 1] >> np.uint32(32 - bits)] = 1
        frequent = np.flatnonzero(counts >= LEAST_RANKED_COUNT)
        frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:ranked]])
        prefix = np.uint64(table.column("slice")[0].as_py()) << np.uint64(32)
        return pa.table({
            "slice": table.column("slice").slice(0, 1),
            "marks": pa.array([np.packbits(marks).tobytes()], pa.binary()),
            "keys": pa.array([(keys[frequent].astype(np.uint64) | prefix).tobytes()], pa.binary()),
            "counts": pa.array([counts[frequent].tobytes()], pa.binary())})

    return run


class ShingleOrder:
    """What the order of shingles needs to know of the corpus; its size is fixed, whatever the corpus.

    Any order gives the same links. This one puts shingles of few documents
    first, then the frequent ones by count, and knows most shingles that occur
    in one document only, which link nothing.
    """

    def __init__(self, slice_bits: int, slices: list):
        self.shift = np.uint64(32 - slice_bits)
        width = 1 << (REPEATED_BITS - slice_bits - 3)
        marks = np.zeros((1 << slice_bits, width), np.uint8)
        for row in slices:
            marks[row["slice"]] = np.frombuffer(row["marks"], np.uint8)
        self.marks = marks.ravel()
        slices = sorted(slices, key=lambda row: row["slice"])
        self.keys = np.frombuffer(b"".join(row["keys"] for row in slices) or b"", np.uint64)
        self.counts = np.frombuffer(b"".join(row["counts"] for row in slices) or b"", np.int64)

    def ranks(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(shingles), np.int64)
        keys = shingles >> self.shift
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)

    def may_repeat(self, shingles: np.ndarray) -> np.ndarray:
        at = shingles >> np.uint64(64 - REPEATED_BITS)
        return (self.marks[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1


def shingle_order(docs: DataFrame, size: int) -> ShingleOrder:
    """Count every shingle of every document and keep the bounded summary that orders them."""
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = min(16, max(4, (4 * partitions - 1).bit_length()))
    slices = (docs.select("text").mapInArrow(_shingle_counts(size, slice_bits), "slice int, keys binary, counts binary")
              .groupBy("slice").applyInArrow(_slice_totals(slice_bits),
                                             "slice int, marks binary, keys binary, counts binary"))
    return ShingleOrder(slice_bits, slices.collect())


def _prefixes(size: int, percent: int, order):
    """Per document: size and digest of its set, and the prefix shingles that may occur elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = order.value
        for batch in (part for whole in batches for part in parts_of(whole, "text")):
            rows = {"n": [], "set_key": [], "prefix_key": [], "shingles": [], "positions": []}
            for found in shingle_sets(_column(batch, "text"), size):
                n = len(found)
                sequence = found[np.argsort(ranking.ranks(found), kind="stable")]
                prefix = sequence[: n - -(-percent * n // 100) + 1] if n else found
                shared = np.flatnonzero(ranking.may_repeat(prefix)) if n else []
                rows["n"].append(n)
                rows["set_key"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                rows["prefix_key"].append(hashlib.blake2b(prefix.tobytes() + b"%d" % n, digest_size=16).digest())
                rows["shingles"].append(prefix[shared].view(np.int64))
                rows["positions"].append(shared)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(rows["n"], pa.int64()), pa.array(rows["set_key"], pa.binary()),
                pa.array(rows["prefix_key"], pa.binary()), pa.array(rows["shingles"], pa.list_(pa.int64())),
                pa.array(rows["positions"], pa.list_(pa.int32()))], ["id", *rows])

    return run


def _whole_sets(size: int, wanted):
    """The full shingle sets of the documents whose ids may be among the wanted ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = wanted.value
        for batch in (part for whole in batches for part in parts_of(whole, "text")):
            batch = batch.filter(pa.array(marked(marks, batch.column("id").to_numpy(zero_copy_only=False))))
            sets = shingle_sets(_column(batch, "text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
                ["id", "shingles"])

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their word n-grams.

    Words are runs of characters other than ASCII white space, with A-Z as a-z.
    A document's set holds its distinct runs of `shingle_words` words; with
    fewer words, the whole sequence is its only element. Documents link when
    100 * |intersection| >= percent * |union|.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the least id reachable by links. A null, empty or blank text has no
    shingles, links with nothing and is its own component. Repeated ids count as
    documents of their own with that id; a row without id gets the component of
    its copies, if any. Other columns are ignored.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "ngram-join")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = spark.sparkContext.broadcast(shingle_order(docs, shingle_words))
    profiles = steps.keep(docs.mapInArrow(
        _prefixes(shingle_words, percent, order),
        "id long, n long, set_key binary, prefix_key binary, shingles array<long>, positions array<int>"))

    # Equal sets count once from here on, and sets with equal prefixes and sizes are compared as one group.
    sets = steps.keep(profiles.where("n > 0").groupBy("set_key", "prefix_key").agg(F.min("id").alias("set_id")))
    groups = profiles.where("n > 0 and size(shingles) > 0").groupBy("prefix_key").agg(
        F.first("n").alias("n"), F.first("shingles").alias("shingles"), F.first("positions").alias("positions"))
    members = sets.where("set_id is not null").select("prefix_key", F.col("set_id").alias("id"))
    postings = steps.keep(groups.select("prefix_key", "n", F.explode(F.arrays_zip("shingles", "positions")).alias("p"))
                          .select("prefix_key", "n", F.col("p.shingles").alias("shingle"), F.col("p.positions").alias("at"))
                          .join(members.groupBy("prefix_key").agg(F.count("*").alias("n_sets")), "prefix_key"))

    # A pair needs percent * (n + m) / (100 + percent) common shingles; its first common one leaves n - at at most.
    def enough(rest: str, total: str) -> str:
        return f"{100 + percent} * ({rest}) >= {percent} * ({total})"

    lists = postings.groupBy("shingle").agg(
        F.sum("n_sets").alias("n_sets"), F.min("n").alias("least_n")).where("n_sets > 1")
    items = steps.keep(postings.drop("n_sets").join(lists.drop("n_sets"), "shingle").where(enough("n - at", "n + least_n"))
                       .join(members, "prefix_key").select(F.col("shingle").alias("key"), "id", F.struct("at", "n").alias("data")))

    def verify(pairs: DataFrame) -> DataFrame:
        """Only the sets of documents that are in a pair are built and shuffled."""
        pairs = steps.keep(pairs)
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        wanted = spark.sparkContext.broadcast(marks_of(ids))
        whole = steps.keep(docs.where("id is not null").mapInArrow(_whole_sets(shingle_words, wanted), "id long, shingles array<long>")
                           .join(ids, "id").dropDuplicates(["id"]))
        links = steps.keep(_verified(pairs, whole, percent))
        steps.release(pairs, whole)
        return links

    def near(x: str, y: str) -> str:
        return " and ".join(enough(f"{z}.n - {z}.at", f"{x}.n + {y}.n") for z in (x, y))

    # Of a list, the item with the fewest rarer shingles is nearest to what all copies share.
    components = connect_lists(items, near, verify, steps)

    least = sets.join(components, F.col("set_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "set_id").alias("component_id"))
    steps.release(postings, items)
    return profiles.select("id", "n", "set_key").join(least, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
