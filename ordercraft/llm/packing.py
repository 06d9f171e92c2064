"""Pack tokenised documents into training sequences of one length, in order and with few cuts.

The documents of a partition form one stream of tokens, and a dynamic programme chooses
where its sequences end. Each sequence costs its padding, a fixed amount, and a
penalty for the text that its end cuts: none between documents, a little between sentences,
more elsewhere. The best start for each end lies in a window that only moves forward, so a
queue of rising costs holds the candidates and each is looked at once. A stream is
worked through in stretches; the tokens after the last chosen end open the next one.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs in tokens of padding: of any sequence, and of an end after a sentence, after a clause and elsewhere.
SEQUENCE_COST, SENTENCE_COST, CLAUSE_COST, WORD_COST = 8, 1, 3, 24
#: Tokens that one run of the programme sees, and the grid of ends in text without sentences.
STRETCH, GRID = 1 << 19, 8
#: Shorter sequences than this only end a stream.
LEAST_UNPADDED = 64


class SentenceEnds:
    """Tells from token ids alone where sentences and clauses end."""

    def __init__(self, tokens: dict[bytes, int]):
        """`tokens` are the bytes of each token and their ids."""
        self.closes, self.clauses, self.breaks, self.opens = (
            np.zeros(max(tokens.values(), default=0) + 2, bool) for _ in range(4))
        for token, i in tokens.items():
            self.closes[i] = re.search(rb"[.!?][\"')\]]*$", token) is not None
            self.clauses[i] = token.endswith((b",", b";", b":"))
            self.breaks[i] = b"\n" in token or token.endswith(("。".encode(), "！".encode(), "？".encode()))
            self.opens[i] = token[:1].isspace()

    def costs(self, ids: np.ndarray) -> np.ndarray:
        """What a cut after each id costs; -1 within a clause. Unknown ids end nothing."""
        known = np.minimum(ids, len(self.closes) - 1)
        next_opens = np.append(self.opens[known[1:]], True)
        cost = np.where(self.clauses[known] & next_opens, CLAUSE_COST, -1)
        cost[self.breaks[known] | self.closes[known] & next_opens] = SENTENCE_COST
        return cost


def possible_ends(ids: np.ndarray, document_ends: np.ndarray, sentences: SentenceEnds, length: int,
                  last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a sequence may end, and what each costs; position 0 comes first."""
    cost = np.append(0, sentences.costs(ids))
    cost[document_ends] = 0
    at = np.flatnonzero(cost >= 0)
    for i in np.flatnonzero(np.diff(np.append(at, len(ids))) > length // 2).tolist():  # long text without sentences
        inside = cost[at[i]:at[i + 1] if i + 1 < len(at) else len(ids)][::GRID]
        inside[inside < 0] = WORD_COST
    if last:  # the rest of the stream may end anywhere, to be split into sequences that need no padding
        rest = cost[-length:]
        rest[rest < 0] = WORD_COST
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def cheapest_ends(at: np.ndarray, costs: np.ndarray, length: int, last: bool) -> np.ndarray:
    """The positions among `at` where sequences end at the lowest total cost.

    Unless the stream ends here (`last`), the final sequence may end anywhere within `length` of the end.
    A sequence is padded to `length` unless its own length is a power of two.
    """
    unpadded: dict[int, list[int]] = {}
    size = 1 if last else LEAST_UNPADDED
    while size < length:
        start = np.searchsorted(at, at - size)
        for end in np.flatnonzero((at >= size) & (at[start] == at - size)).tolist():
            unpadded.setdefault(end, []).append(int(start[end]))
        size *= 2
    positions, penalties = at.tolist(), costs.tolist()
    total, origin = [0], [0]
    queue = deque([(0, 0, 0)])  # (total cost + position, position, index), rising in all three
    for j in range(1, len(positions)):
        p = positions[j]
        while queue[0][1] < p - length:
            queue.popleft()
        best, _, i = queue[0]
        best += length - p
        for k in unpadded.get(j, ()):
            if total[k] < best:
                best, i = total[k], k
        best += SEQUENCE_COST + penalties[j]
        total.append(best)
        origin.append(i)
        while queue and queue[-1][0] >= best + p:
            queue.pop()
        queue.append((best + p, p, j))
    j = len(positions) - 1
    if not last:
        first = int(np.searchsorted(at, at[-1] - length, "right"))
        j = min(range(first, len(positions)), key=lambda k: total[k])
    ends = []
    while j:
        ends.append(positions[j])
        j = origin[j]
    return np.array(ends[::-1], np.int64)


class _Stream:
    """The tokens of one partition that are not yet in a sequence."""

    def __init__(self, sentences: SentenceEnds, length: int, first_sequence: int):
        self.sentences, self.length, self.sequence = sentences, length, first_sequence
        self.ids: list[np.ndarray] = []
        self.documents: list[tuple] = []  # id, tokens, tokens already placed
        self.held = 0

    def add(self, document, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.documents.append((document, len(ids), 0))
        self.held += len(ids)

    def place(self, last: bool, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        """Put the stream into sequences, except for what follows the last chosen end."""
        if not self.held:
            return
        ids = np.concatenate(self.ids)
        sizes = np.array([n - placed for _, n, placed in self.documents], np.int64)
        document_ends = np.cumsum(sizes)
        ends = cheapest_ends(*possible_ends(ids, document_ends, self.sentences, self.length, last), self.length, last)
        pieces = np.union1d(ends, document_ends)
        pieces = pieces[pieces <= ends[-1]]
        starts = np.append(0, pieces[:-1])
        document = np.searchsorted(document_ends, starts, "right")
        sequence = np.searchsorted(ends, starts, "right")
        before = np.array([placed for _, _, placed in self.documents], np.int64)
        packed, size = ids.tobytes(), ids.itemsize
        yield pa.RecordBatch.from_pydict({
            "id": pa.array([self.documents[d][0] for d in document.tolist()], kind),
            "start": starts - (document_ends - sizes)[document] + before[document], "length": pieces - starts,
            "doc_tokens": np.array([n for _, n, _ in self.documents], np.int64)[document],
            "sequence_id": self.sequence + sequence, "offset": starts - np.append(0, ends)[sequence],
            "ids": pa.array([packed[a * size:b * size] for a, b in zip(starts.tolist(), pieces.tolist())], pa.binary())})
        self.sequence += len(ends)
        done = int(np.searchsorted(document_ends, ends[-1], "right"))
        self.documents = self.documents[done:]
        self.ids, self.held = [ids[ends[-1]:].copy()], len(ids) - int(ends[-1])
        if self.documents:
            name, n, _ = self.documents[0]
            self.documents[0] = (name, n, n - int(document_ends[done] - ends[-1]))


def _packed(sentences, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, kind = _Stream(sentences.value, length, TaskContext.get().partitionId() << 40), pa.null()
        for batch in batches:
            kind = batch.schema.field("id").type
            for document, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                stream.add(document, np.append(np.frombuffer(ids or b"", "<u4"), np.uint32(end_id)))
                if stream.held >= STRETCH:
                    yield from stream.place(False, kind)
        yield from stream.place(True, kind)

    return run


def pack_documents(tokens: DataFrame, sentences: SentenceEnds, length: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id") -> DataFrame:
    """Put all documents, each followed by `end_id`, into sequences of at most `length` tokens.

    `tokens` has ``ids`` as packed little-endian unsigned 32-bit integers; null counts as no
    tokens, so such a document is its end id alone. Documents keep their order within a partition.
    `length` must be a power of two.

    Returns one row per piece of a document: the id; ``start`` and ``length``, the
    tokens of the document before and in the piece; ``doc_tokens``, those of the whole document; ``sequence_id``
    and ``offset``, where the piece lies; and its ``ids``. Rows that repeat an id, or have none, are documents of
    their own. No rows give no rows. Other columns are ignored.
    """
    rows = tokens.select(F.col(id_col).alias("id"), "ids")
    known = tokens.sparkSession.sparkContext.broadcast(sentences)  # its size is that of the vocabulary
    return rows.mapInArrow(
        _packed(known, length, end_id), f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary").withColumnRenamed("id", id_col)
