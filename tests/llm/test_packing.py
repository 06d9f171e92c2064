"""Packing: every token lies in one piece, sequences have no gaps and little padding; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import tokenizers

from ordercraft.llm.bpe import read_ranks
from ordercraft.llm.encoders import encode_by_ranks
from ordercraft.llm.packing import SentenceEnds, cheapest_ends, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"


def padding(sizes) -> int:
    return sum(0 if n & (n - 1) == 0 else 1024 - n for n in sizes)


def check_pieces(rows, expected: dict[int, list[int]]) -> list[int]:
    """The sizes of all sequences, once their pieces are known to hold each document once and in order."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        documents[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in expected.items():
        at = 0
        for start, piece in sorted(documents[i]):
            assert start == at and ids[start:start + len(piece)] == piece
            at += len(piece)
        assert at == len(ids)
    sizes = []
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) <= 1024
    return sizes


def test_documents_are_packed_whole(spark):
    draw = random.Random(8)
    words = ["harbour", "boats", "and", "a", "lighthouse", "stands.", "Fish", "swim,", "really?", "far"]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 50, 900, 4000]))) for _ in range(900)]
    texts += [None, "", "a" * 30000, "harbour boats " * 9000, "\n" * 3000]
    library = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    expected = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, start int, ids int").repartition(2)
    rows = pack_documents(encode_by_ranks(docs, RANKS), SentenceEnds(read_ranks(RANKS))).collect()
    sizes = check_pieces(rows, expected)
    assert padding(sizes) < 0.01 * sum(sizes)
    assert len(sizes) < 1.1 * sum(sizes) / 1024


def test_few_documents_and_repeated_or_missing_ids(spark):
    sentences = SentenceEnds(read_ranks(RANKS))
    tokens = "doc_id long, ids binary"
    assert pack_documents(spark.createDataFrame([], tokens), sentences).count() == 0
    ids = np.arange(5, 8, dtype="<u4").tobytes()
    rows = pack_documents(spark.createDataFrame([(1, ids), (1, ids), (None, ids), (2, None)], tokens).coalesce(1), sentences).collect()
    assert sum(r.length for r in rows) == 13 and {r.doc_id for r in rows} == {1, 2, None}
    assert [r.doc_tokens for r in rows if r.doc_id == 2] == [1]


def test_ends_cost_as_little_as_those_of_every_choice():
    """Against a programme that looks at every start for every end."""
    draw = np.random.default_rng(6)
    for last in (True, False):
        for _ in range(30):
            at = np.unique(np.concatenate(([0], np.cumsum(draw.integers(1, 90, 60)))))
            costs = draw.integers(0, 30, len(at))
            ends = cheapest_ends(at, costs, 256, last)
            least_unpadded = 1 if last else 64

            def cost(a: int, b: int) -> int:
                size = int(at[b] - at[a])
                return 8 + int(costs[b]) + (0 if size & (size - 1) == 0 and size >= least_unpadded else 256 - size)

            total = [0]
            for j in range(1, len(at)):
                total.append(min(total[i] + cost(i, j) for i in range(j) if at[j] - at[i] <= 256))
            chosen = np.searchsorted(at, np.append(0, ends)).tolist()
            assert sum(cost(a, b) for a, b in zip(chosen, chosen[1:])) == total[chosen[-1]]
            assert at[-1] - ends[-1] < 256 and (not last or ends[-1] == at[-1])
