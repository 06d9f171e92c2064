"""Align the tokens of two tokenizers, and score each document by how common its alignments are.

Byte offsets at which tokens of both sides end cut a text into groups; every token
of one side is linked with every token of the other in its group. An inverted index holds,
for each pair of linked ids, the documents with such a link as a compressed bitmap, and further bitmaps
(planes) with the binary digits of how often the pair is linked there beyond once. The index is
cut into blocks of documents, which are disjoint: merging a pair's bitmaps adds up their bits, so its
corpus-wide count is a sum, and only counts and small bitmaps are shuffled. The counts then return along the
same bitmaps to the documents of each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.bpe import read_ranks
from ordercraft.llm.encoders import Shared, piece_encoding, rank_encoding, read_model
from ordercraft.llm.steps import Steps
from ordercraft.llm.words import parts_of

#: Documents and bytes of text in a block. A bitmap of a whole block takes an eighth of a byte a document.
BLOCK_DOCUMENTS, BLOCK_BYTES = 8192, 1 << 22
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
#: Groups with more links than this are linked by distinct ids.
WIDE = 4096


class Encoded(NamedTuple):
    """Token ids of consecutive documents, and how many each document has."""
    ids: np.ndarray
    counts: np.ndarray


class TokenPair:
    """Both tokenizers: byte-level ranks on the text after a space, and pieces, which add that space themselves."""

    def __init__(self, files: tuple[dict[bytes, int], bytes]):
        ranks, model = files
        self.left, self.right = rank_encoding(ranks), piece_encoding(model)
        self.left_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.left_sizes[list(ranks.values())] = list(map(len, ranks))
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.right.id_to_piece, range(self.right.vocab_size())))]
        self.right_sizes = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))

    def encode(self, texts: list[str | None]) -> tuple[Encoded, Encoded]:
        """Tokens of both sides; a text that is missing, or that the pieces do not give back, has none."""
        left, right = [], []
        for text, pieces in zip(texts, self.right.encode([t or "" for t in texts], num_threads=1)):
            whole = b"".join(map(self.pieces.__getitem__, pieces)) == f" {text}".encode() if text else False
            left.append(np.array(self.left.encode_ordinary(" " + text) if whole else [], np.int64))
            right.append(np.array(pieces if whole else [], np.int64))
        return tuple(Encoded(np.concatenate(side), np.fromiter(map(len, side), np.int64, len(side))) for side in (left, right))


class Groups:
    """The groups of consecutive documents, each with the tokens of both sides that end where both do."""

    def __init__(self, pair: TokenPair, texts: list[str | None]):
        (self.left, n_left), (self.right, n_right) = pair.encode(texts)
        left_ends, right_ends = np.cumsum(pair.left_sizes[self.left]), np.cumsum(pair.right_sizes[self.right])
        ends = np.intersect1d(left_ends, right_ends, assume_unique=True)
        self.left_group, self.right_group = np.searchsorted(ends, left_ends), np.searchsorted(ends, right_ends)
        #: Tokens before each group, and of all.
        self.left_at = np.append(0, np.cumsum(np.bincount(self.left_group, minlength=len(ends))))
        self.right_at = np.append(0, np.cumsum(np.bincount(self.right_group, minlength=len(ends))))
        self.n_left, self.n_right = n_left, n_right
        #: Groups before each document, and of all.
        self.at = np.searchsorted(self.left_at, np.append(0, np.cumsum(n_left)))
        self.document = np.repeat(np.arange(len(texts)), np.diff(self.at))
        self.n_links = np.diff(self.left_at) * np.diff(self.right_at)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Left id, right id and document of the links, and how many each entry stands for."""
        n_right = np.diff(self.right_at)[self.left_group]
        narrow = self.n_links[self.left_group] <= WIDE
        n_right = np.where(narrow, n_right, 0)
        ends = np.cumsum(n_right)
        right = np.repeat(self.right_at[self.left_group] - ends + n_right, n_right) + np.arange(ends[-1] if len(ends) else 0)
        found = [(np.repeat(self.left, n_right), self.right[right], np.repeat(self.document[self.left_group], n_right),
                  np.ones(len(right), np.int64))]
        for g in np.flatnonzero(self.n_links > WIDE).tolist():
            a, n_a = np.unique(self.left[self.left_at[g]:self.left_at[g + 1]], return_counts=True)
            b, n_b = np.unique(self.right[self.right_at[g]:self.right_at[g + 1]], return_counts=True)
            found.append((np.repeat(a, len(b)), np.tile(b, len(a)), np.full(len(a) * len(b), self.document[g]), np.outer(n_a, n_b).ravel()))
        return tuple(np.concatenate(column) for column in zip(*found))

    def texts(self) -> list[str]:
        """Of each document, the ids of its groups as ``a1,a2|b1;a3|b2,b3``."""
        numbers = _numbers(int(max(self.left.max(initial=0), self.right.max(initial=0))).bit_length())
        written = np.empty(len(self.left) + len(self.right), object)
        ends_side = np.append(np.diff(self.left_group), 1) > 0
        written[np.arange(len(self.left)) + self.right_at[self.left_group]] = numbers[ends_side.astype(int), self.left]
        ends_side = 2 * (np.append(np.diff(self.right_group), 1) > 0)
        written[np.arange(len(self.right)) + self.left_at[self.right_group + 1]] = numbers[ends_side, self.right]
        cuts = np.append(0, np.cumsum(self.n_left + self.n_right)).tolist()
        return ["".join(written[a:b].tolist())[:-1] for a, b in zip(cuts, cuts[1:])]


@cache
def _numbers(bits: int) -> np.ndarray:
    """Decimal numbers followed by a comma, a bar and a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(1 << bits)] for mark in ",|;"], object)


def bitmaps(runs: np.ndarray, documents: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """A compressed bitmap for each run of sorted documents, given where runs start (and the end).

    It lists the documents as 16-bit numbers, or has a bit for each of the block, whichever is shorter.
    """
    sizes = np.diff(runs)
    words = np.minimum(sizes, BITMAP_BYTES // 2)
    ends = np.cumsum(words)
    data = np.empty(ends[-1] if len(ends) else 0, "<u2")
    dense = sizes >= BITMAP_BYTES // 2
    data[np.repeat(~dense, words)] = documents[np.repeat(~dense, sizes)]
    for i in np.flatnonzero(dense).tolist():
        bits = np.zeros(BLOCK_DOCUMENTS, np.uint8)
        bits[documents[runs[i]:runs[i + 1]]] = 1
        data[ends[i] - words[i]:ends[i]] = np.packbits(bits, bitorder="little").view("<u2")
    offsets = np.append(0, 2 * ends).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]), sizes


def documents_of(maps: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `bitmaps`: all documents, and the number of the bitmap that each comes from."""
    sizes = pc.binary_length(maps).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(maps.to_pylist()), "<u2")
    ends = np.cumsum(sizes // 2)
    dense = sizes == BITMAP_BYTES
    of = np.repeat(np.arange(len(sizes)), sizes // 2)
    found = [(data[~dense[of]].astype(np.int64), of[~dense[of]])]
    for i in np.flatnonzero(dense).tolist():
        inside = np.flatnonzero(np.unpackbits(data[ends[i] - BITMAP_BYTES // 2:ends[i]].view(np.uint8), bitorder="little"))
        found.append((inside, np.full(len(inside), i)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _postings(groups: Groups, n_right_ids: int) -> dict[str, pa.Array]:
    """For each linked pair of a block: in how many documents, in which (first plane), and how often there beyond once."""
    left, right, document, weight = groups.links()
    keys = (left * n_right_ids + right) * BLOCK_DOCUMENTS + document
    if (weight == 1).all():
        keys, times = np.unique(keys, return_counts=True)
    else:
        keys, inverse = np.unique(keys, return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, inverse, weight)
    pair, document = np.divmod(keys, BLOCK_DOCUMENTS)
    new_pair = np.concatenate(([True], pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, bool)
    number = np.cumsum(new_pair) - 1
    # Entries by pair and plane: plane 0 has all documents, plane k those with digit k - 1 in times - 1.
    n_planes = 1 + int(times.max(initial=1) - 1).bit_length()
    entries = [np.arange(len(keys))] + [np.flatnonzero((times - 1) >> k & 1) for k in range(n_planes - 1)]
    plane = np.repeat(np.arange(n_planes), list(map(len, entries)))
    entries = np.concatenate(entries)
    order = np.argsort(number[entries] * n_planes + plane, kind="stable")
    entries, plane = entries[order], plane[order]
    run = number[entries] * n_planes + plane
    starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))) if len(run) else np.zeros(0, np.int64)
    maps, _ = bitmaps(np.append(starts, len(run)), document[entries])
    first = np.flatnonzero(new_pair)
    lists = np.searchsorted(number[entries][starts], np.arange(len(first) + 1)).astype(np.int32)
    a, b = np.divmod(pair[first], n_right_ids)
    # Planes without any document are left out, so each of the others says which it is.
    return {"a": pa.array(a.astype(np.int32)), "b": pa.array(b.astype(np.int32)),
            "n_docs": pa.array(np.diff(np.append(first, len(pair))).astype(np.int32)),
            "planes": pa.ListArray.from_arrays(pa.array(lists), maps),
            "plane_numbers": pa.ListArray.from_arrays(pa.array(lists), pa.array(plane[starts].astype(np.int8)))}


#: Columns of an index, for the documents of a block and for its postings.
_OF_DOCUMENTS = {"document": pa.int32(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
                 "groups_sha256": pa.string()}
_OF_POSTINGS = {"a": pa.int32(), "b": pa.int32(), "n_docs": pa.int32(), "planes": pa.list_(pa.binary()), "plane_numbers": pa.list_(pa.int8())}


def _index(pair: Shared):
    """Rows of two kinds: the documents of each block, and its postings."""

    def filled(columns: dict, n: int, kind: pa.DataType) -> pa.RecordBatch:
        types = {"block": pa.int64(), "id": kind} | _OF_DOCUMENTS | _OF_POSTINGS
        return pa.RecordBatch.from_pydict({name: columns.get(name, pa.nulls(n, t)) for name, t in types.items()})

    def block(number: int, ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        groups = Groups(pair.get(), texts)
        n_links = np.bincount(groups.document, groups.n_links, len(texts)).astype(np.int64)
        digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in groups.texts()]
        yield filled({"block": pa.array(np.full(len(texts), number)), "document": pa.array(np.arange(len(texts), dtype=np.int32)),
                      "id": ids, "n_a": pa.array(groups.n_left), "n_b": pa.array(groups.n_right),
                      "n_groups": pa.array(np.diff(groups.at)), "n_links": pa.array(n_links), "groups_sha256": pa.array(digests, pa.string())},
                     len(texts), ids.type)
        postings = _postings(groups, len(pair.get().pieces))
        n = len(postings["a"])
        yield filled(postings | {"block": pa.array(np.full(n, number))}, n, ids.type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 40, [], 0
        for part in (part for batch in batches for part in parts_of(batch, "text", BLOCK_BYTES // 4)):
            for first in range(0, part.num_rows, BLOCK_DOCUMENTS):
                piece = part.slice(first, BLOCK_DOCUMENTS)
                n_bytes = pc.sum(pc.binary_length(piece.column("text"))).as_py() or 0
                if held and (size + n_bytes > BLOCK_BYTES or sum(p.num_rows for p in held) + piece.num_rows > BLOCK_DOCUMENTS):
                    yield from _joined(held, number, block)
                    number, held, size = number + 1, [], 0
                held.append(piece)
                size += n_bytes
        if held:
            yield from _joined(held, number, block)

    return run


def _joined(parts: list[pa.RecordBatch], number: int, block) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(parts).combine_chunks()
    return block(number, pa.concat_arrays(table.column("id").chunks), table.column("text").to_pylist())


def _returned(table: pa.Table) -> pa.Table:
    """Sum up, for each document of one block, the counts of its links and the links whose count is the best."""
    planes = pa.concat_arrays(table.column("planes").chunks)
    numbers = pa.concat_arrays(table.column("plane_numbers").chunks).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    row_of = np.repeat(np.arange(len(planes)), pc.list_value_length(planes).to_numpy(zero_copy_only=False))
    document, of = documents_of(planes.flatten())
    times = (1 << np.maximum(numbers - 1, 0))[of]
    count = table.column("count").to_numpy()[row_of[of]]
    best = table.column("best").to_numpy()[row_of[of]]
    sums = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
    np.add.at(sums[0], document, times * count)
    np.add.at(sums[1], document, times * best)
    found = np.unique(document)
    return pa.table({"block": pa.array(np.full(len(found), table.column("block")[0].as_py())), "document": pa.array(found.astype(np.int32)),
                     "count_sum": sums[0][found], "n_best": sums[1][found]})


def alignment_scores(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text and score its links by the number of documents that share them.

    `ranks_path` names the rank file of side a, `model_path` the piece model of side b. Strings of special tokens are
    plain text.

    Returns one row per row of `docs`: the id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``count_sum``, the
    number of documents with the same link, summed over the links; ``n_best``, the links that occur in the most
    documents among those of their a id, ties included; and ``groups_sha256``, the digest of the groups as
    `aligned_groups` writes them. Texts that are null or empty, or that one side does not give back byte for byte, have
    zeros and an empty digest. Rows that repeat an id are documents of their own. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "alignment")
    pair = Shared(docs.sparkSession, (read_ranks(ranks_path), read_model(model_path)), TokenPair)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = steps.keep(rows.mapInArrow(_index(pair), (
        f"block long, id {rows.schema['id'].dataType.simpleString()}, document int, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, a int, b int, n_docs int, planes array<binary>, plane_numbers array<tinyint>")))

    postings = index.where("a is not null").select("block", "a", "b", "n_docs", "planes", "plane_numbers")
    counts = postings.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    scores = steps.keep(counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    returned = postings.join(scores.hint("merge"), ["a", "b"]).select("block", "planes", "plane_numbers", "count", "best").groupBy("block").applyInArrow(
        _returned, "block long, document int, count_sum long, n_best long")
    return index.where("document is not null").join(returned, ["block", "document"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")


def aligned_groups(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and ``groups``, its aligned tokens as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    pair = Shared(docs.sparkSession, (read_ranks(ranks_path), read_model(model_path)), TokenPair)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in parts_of(batch, "text", BLOCK_BYTES // 4)):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(Groups(
                pair.get(), part.column("text").to_pylist()).texts(), pa.string())], ["id", "groups"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, groups string").withColumnRenamed("id", id_col)
