"""Byte-level byte-pair encoding and decoding of whole corpora.

Texts are cut into pre-tokens without regular expressions. Every character
gets a class, and a small automaton over these classes knows where pre-tokens
start. Its steps are functions from state to state, and composing functions is
associative, so the automaton runs over many stretches of text at once: first the
composed function of each stretch, then the state each starts in, then all
starts. Each distinct pre-token is merged once and its ids kept.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.words import parts_of, stretch_hashes

_STRETCH = 128  # characters that one lane of the scan steps through
_CHARS_AT_ONCE = 1 << 20
_KEPT_WORDS = 1 << 17
_LONG = 100  # characters from which a pre-token is merged by itself
_NO_PAIR = 1 << 62

# Classes of characters. Those from SHORT_SUFFIX to SPACE_BEFORE_TEXT depend on what follows.
(LETTER, NUMBER, OTHER, SHORT_SUFFIX, LONG_SUFFIX, BLANK_BEFORE_TEXT, SPACE_BEFORE_TEXT, WHITE_SPACE, TEXT_START) = range(9)
_N_CLASSES = 9
_SEPARATOR = "\ud800"  # half a surrogate pair, which no text holds; it starts each text
# States: what the pre-token read last consists of, or what may still join it.
_IN_LETTERS, _IN_NUMBERS, _IN_OTHER, _IN_WHITE_SPACE, _AFTER_SPACE, _CLOSED, _ONE_MORE, _TWO_MORE = range(8)
_RUN_OF = {LETTER: _IN_LETTERS, NUMBER: _IN_NUMBERS, OTHER: _IN_OTHER}


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token starts at this character."""
    if kind == TEXT_START:
        return _CLOSED, True
    if state == _TWO_MORE:
        return _ONE_MORE, False
    if state == _ONE_MORE:
        return _CLOSED, False
    if kind in (SHORT_SUFFIX, LONG_SUFFIX):  # an apostrophe before one of the English suffixes
        if state in (_IN_OTHER, _AFTER_SPACE):
            return _IN_OTHER, False
        return (_ONE_MORE if kind == SHORT_SUFFIX else _TWO_MORE), True
    if kind in _RUN_OF:
        return _RUN_OF[kind], state not in (_RUN_OF[kind], _AFTER_SPACE)
    if kind == SPACE_BEFORE_TEXT:
        return _AFTER_SPACE, True
    if kind == BLANK_BEFORE_TEXT:
        return _CLOSED, True
    return _IN_WHITE_SPACE, state != _IN_WHITE_SPACE


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions from state to state that runs of characters make, the identity first.

    Returns their values; by function and class, the function with that
    character added; and by state and class, the next state and whether a
    pre-token starts.
    """
    single = [tuple(_step(state, kind)[0] for state in range(8)) for kind in range(_N_CLASSES)]
    known = {tuple(range(8)): 0}
    queue = list(known)
    for f in queue:
        for g in single:
            if (h := tuple(g[x] for x in f)) not in known:
                known[h] = len(known)
                queue.append(h)
    values = np.array(queue, np.uint8)
    product = np.array([known[tuple(g[x] for x in f)] for f in queue for g in single], np.intp)
    steps = [_step(state, kind) for state in range(8) for kind in range(_N_CLASSES)]
    return values, product, np.array([s for s, _ in steps], np.intp), np.array([start for _, start in steps])


@cache
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    every = "".join(map(chr, range(0x110000)))
    found = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE_SPACE)):
        for run in regex.finditer(pattern, every):
            found[run.start():run.end()] = kind
    found[ord(_SEPARATOR)] = TEXT_START
    return found


def _starts(kinds: np.ndarray) -> np.ndarray:
    """Run the automaton over a row of classes; true where a pre-token starts."""
    values, product, next_state, starts = _functions()
    lanes = -(-len(kinds) // _STRETCH)
    columns = np.full(lanes * _STRETCH, TEXT_START, np.uint8)
    columns[: len(kinds)] = kinds
    columns = columns.reshape(lanes, _STRETCH).T.copy()
    composed = np.zeros(lanes, np.intp)  # the identity
    for column in columns:
        composed = product[composed * _N_CLASSES + column]
    # Compose the stretches with all before them, in steps of doubling reach.
    reach, until = 1, values[composed]
    while reach < lanes:
        until[reach:] = np.take_along_axis(until[reach:], until[:-reach].copy(), axis=1)
        reach *= 2
    states = np.concatenate(([_CLOSED], until[:-1, _CLOSED])).astype(np.intp)
    found = np.empty(columns.shape, bool)
    for at, column in enumerate(columns):
        move = states * _N_CLASSES + column
        found[at] = starts[move]
        states = next_state[move]
    return found.T.ravel()[: len(kinds)]


def cut(joined: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of texts joined by separators, where pre-tokens start, and which of these are separators.

    Pre-tokens are runs of letters, of numbers or of other characters. One space
    before a run belongs to it. The English suffixes 's 't 're 've 'm 'll 'd stand
    apart, and so does white space, whose last character before a run is a pre-token
    of its own unless it is a space.
    """
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _classes()[codes]
    blank = np.flatnonzero(kinds == WHITE_SPACE)
    blank = blank[(kinds[blank + 1] != WHITE_SPACE) & (kinds[blank + 1] != TEXT_START)]
    kinds[blank] = np.where(codes[blank] == 32, SPACE_BEFORE_TEXT, BLANK_BEFORE_TEXT)
    marks = np.flatnonzero(codes == 39)
    kinds[marks[np.isin(codes[marks + 1], [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    marks = marks[marks + 2 < len(codes)]
    for a, b in ("re", "ve", "ll"):
        kinds[marks[(codes[marks + 1] == ord(a)) & (codes[marks + 2] == ord(b))]] = LONG_SUFFIX
    at = np.flatnonzero(_starts(kinds))
    return codes, at, np.flatnonzero(kinds[at] == TEXT_START)


def _laid_out(pool: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches pool[first:first + length], one after the other."""
    ends = np.cumsum(lengths)
    return pool[np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Vocabulary:
    """Encodes texts with the merges that a table of token ranks allows, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words: dict[str, bytes] = {}  # ids of pre-tokens merged before, packed
        tokens = sorted(ranks, key=ranks.get)
        lengths = np.zeros(ranks[tokens[-1]] + 1, np.int64)
        lengths[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.offsets = np.concatenate(([0], np.cumsum(lengths)))
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        # Every pair of tokens that makes a token, by both their ids, for a search of many pairs at once.
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                       if t[:i] in ranks and t[i:] in ranks)
        self.pairs = np.array([p for p, _ in pairs] + [_NO_PAIR], np.int64)
        self.unions = np.array([u for _, u in pairs] + [_NO_PAIR], np.int64)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def _unions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.unions[at], _NO_PAIR)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Merge many pre-tokens side by side.

        In each, time and again, the neighbours whose union has the lowest rank
        become one token, the first of them if there are several.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word_of = np.repeat(np.arange(len(words)), lengths)
        done_parts, done_words = [], []
        unions = np.full(len(parts), _NO_PAIR)  # of each part and the next
        inside = np.flatnonzero(word_of[:-1] == word_of[1:])
        unions[inside] = self._unions(parts[inside], parts[inside + 1])
        while len(parts):
            first = np.flatnonzero(np.concatenate(([True], word_of[1:] != word_of[:-1])))
            sizes = np.diff(np.append(first, len(parts)))
            least = np.minimum.reduceat(unions, first)
            open_parts = np.repeat(least != _NO_PAIR, sizes)
            if not open_parts.all():
                done_parts.append(parts[~open_parts])
                done_words.append(word_of[~open_parts])
                parts, unions, word_of = parts[open_parts], unions[open_parts], word_of[open_parts]
                sizes, least = sizes[least != _NO_PAIR], least[least != _NO_PAIR]
                if not len(parts):
                    break
            at = np.flatnonzero(unions == np.repeat(least, sizes))
            at = at[np.concatenate(([True], word_of[at[1:]] != word_of[at[:-1]]))]
            parts[at] = least
            kept = np.ones(len(parts), bool)
            kept[at + 1] = False
            parts, unions, word_of = parts[kept], unions[kept], word_of[kept]
            at -= np.arange(len(at))
            for left in (at[at > 0] - 1, at[at < len(parts) - 1]):
                inside = word_of[left] == word_of[left + 1]
                unions[left[inside]] = self._unions(parts[left[inside]], parts[left[inside] + 1])
                unions[left[~inside]] = _NO_PAIR
            unions[-1] = _NO_PAIR
        word_of = np.concatenate(done_words)
        order = np.argsort(word_of, kind="stable")
        ids = np.concatenate(done_parts)[order].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(word_of, minlength=len(words)) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, data: bytes) -> bytes:
        """The same for one long pre-token, with its pairs in a heap and its parts in a linked list."""
        end = list(range(1, len(data) + 1))  # of the part that starts here; 0 once it has joined the one before
        start_before = list(range(-1, len(data) - 1))
        heap = [(rank, i, i + 2) for i in range(len(data) - 1) if (rank := self.ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)

        def offer(i: int, until: int) -> None:
            if (rank := self.ranks.get(data[i:until])) is not None:
                heapq.heappush(heap, (rank, i, until))

        while heap:
            _, i, until = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= len(data) or end[middle] != until:
                continue
            end[i], end[middle] = until, 0
            if until < len(data):
                start_before[until] = i
                offer(i, end[until])
            if start_before[i] >= 0:
                offer(start_before[i], until)
        return np.array([self.ranks[data[i:e]] for i, e in enumerate(end) if e], "<u4").tobytes()

    def _ids(self, words: list[str]) -> list[bytes]:
        """Packed ids of distinct pre-tokens; those not seen before are merged now."""
        if len(self.words) > _KEPT_WORDS:
            self.words.clear()
        self.words[_SEPARATOR] = b""
        new = [w for w in words if w not in self.words]
        short = [w for w in new if len(w) <= _LONG]
        if short:
            self.words.update(zip(short, self._merge([w.encode() for w in short])))
        self.words.update((w, self._merge_long(w.encode())) for w in new if len(w) > _LONG)
        return [self.words[w] for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        joined = _SEPARATOR + _SEPARATOR.join(texts) + _SEPARATOR
        codes, at, separators = cut(joined)
        distinct, index, word_of = np.unique(stretch_hashes(codes, at), return_index=True, return_inverse=True)
        ends = np.append(at[1:], len(codes))[index].tolist()
        packed = self._ids([joined[a:b] for a, b in zip(at[index].tolist(), ends)])
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        pool = np.frombuffer(b"".join(packed), "<u4")
        first = np.cumsum([0, *(len(p) // 4 for p in packed[:-1])])
        ids = _laid_out(pool, first[word_of], lengths[word_of]).tobytes()
        cuts = (np.cumsum(lengths[word_of])[separators] * 4).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, gathered by their offsets in the vocabulary."""
        return _laid_out(self.bytes, self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]).tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with filesystem.open_input_stream(path) as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.read().splitlines())}


_vocabularies: dict[str, Vocabulary] = {}  # of this worker, by digest


def _vocabulary(ranks) -> Vocabulary:
    digest, known = ranks.value
    if digest not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[digest] = Vocabulary(known)
    return _vocabularies[digest]


def _encoded(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for part in parts_of(batch, "text", _CHARS_AT_ONCE):
                ids = vocabulary.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    return run


def _decoded(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for part in parts_of(batch, "ids", 4 * _CHARS_AT_ONCE):
                texts = [vocabulary.decode(np.frombuffer(x, "<u4").astype(np.int64)) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return run


class ByteBpe:
    """Encodes and decodes text columns with the merges of a rank file."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self._ranks = spark.sparkContext.broadcast((hashlib.sha256(repr(ranks).encode()).hexdigest(), ranks))

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per row of `docs`: the id, and ``ids``, the text's token ids as little-endian unsigned 32-bit integers.

        A null text counts as empty and has no ids. No string is a special token. Other columns are ignored.
        """
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        kind = rows.schema["id"].dataType.simpleString()
        return rows.mapInArrow(_encoded(self._ranks), f"id {kind}, ids binary").withColumnRenamed("id", id_col)

    def decode(self, tokens: DataFrame) -> DataFrame:
        """`tokens`, as `encode` returns them, with the text's UTF-8 bytes as ``decoded``."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
        return tokens.mapInArrow(_decoded(self._ranks), f"{columns}, decoded binary")
