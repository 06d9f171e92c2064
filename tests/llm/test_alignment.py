"""Token alignment against a plain version of its definition; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from ordercraft.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"


def groups_of(texts: dict) -> dict[int, list[tuple[list, list]]]:
    """Groups of every text, from the tokenizers' own files and libraries."""
    left = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    found = {}
    for i, text in texts.items():
        a = [(t, bytes(byte_of[c] for c in left.id_to_token(t))) for t in left.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(t, bytes([int(right.id_to_piece(t)[3:5], 16)]) if right.is_byte(t) else right.id_to_piece(t).replace("▁", " ").encode())
             for t in right.encode(text or "")]
        whole = f" {text}".encode()
        found[i] = []
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            continue
        sides, ends = [], []
        for side in (a, b):
            ends.append(np.cumsum([len(x) for _, x in side]).tolist())
            sides.append([t for t, _ in side])
        common = sorted(set(ends[0]) & set(ends[1]))
        for before, end in zip([0, *common], common):
            found[i].append(tuple([t for t, e in zip(side, at) if before < e <= end] for side, at in zip(sides, ends)))
    return found


def expected(texts: dict) -> dict[int, tuple]:
    groups = groups_of(texts)
    links = {i: Counter((a, b) for left, right in own for a in left for b in right) for i, own in groups.items()}
    counts = Counter(pair for own in links.values() for pair in own)
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = {}
    for i, own in groups.items():
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        rows[i] = (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), links[i].total(),
                   sum(n for pair, n in links[i].items() if counts[pair] == highest[pair[0]]),
                   sum(n * counts[pair] for pair, n in links[i].items()), hashlib.sha256(text.encode()).hexdigest() if own else "")
    return rows


def scores(spark, texts: dict) -> dict[int, tuple]:
    rows = alignment.alignment_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), *FILES).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}


@pytest.fixture(scope="module")
def texts() -> dict:
    draw = random.Random(4)
    words = ["Überraschung", "internationalization", "the", "the", "und", "1234567", "naïve", "…", "<|endoftext|>", "\n\n", "  ", "中文字", "🙂", "\t"]
    rows = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(60)]
    return dict(enumerate([*rows, rows[0], rows[0], None, "", " ", "a ▁ piece mark is not given back", "ab" * 3000, "=-" * 2000]))


def test_scores_equal_the_definition(spark, texts):
    assert scores(spark, texts) == expected(texts)


def test_small_blocks_and_groups_linked_by_distinct_ids_give_the_same(texts, monkeypatch):
    """Without Spark, as workers would not see the changed limits."""
    pair = alignment.TokenPair((alignment.read_ranks(FILES[0]), alignment.read_model(FILES[1])))
    rows = list(texts.values())

    def linked() -> Counter:
        found = Counter()
        for a, b, document, n in zip(*(x.tolist() for x in alignment.Groups(pair, rows).links())):
            found[a, b, document] += n
        return found

    before = linked()
    monkeypatch.setattr(alignment, "WIDE", 1)
    assert linked() == before


def test_bitmaps_give_back_their_documents():
    runs = [np.arange(3), np.array([5]), np.arange(0, 8192, 2), np.arange(512), np.array([8191])]
    maps, _ = alignment.bitmaps(np.append(0, np.cumsum(list(map(len, runs)))), np.concatenate(runs))
    assert max(map(len, maps.to_pylist())) == 1024
    documents, of = alignment.documents_of(maps)
    for i, run in enumerate(runs):
        assert sorted(documents[of == i].tolist()) == run.tolist()


def test_groups_are_written_out(spark, texts):
    got = alignment.aligned_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), *FILES).collect()
    assert {r.doc_id: r.groups for r in got} == {
        i: ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own) for i, own in groups_of(texts).items()}


def test_no_rows_missing_texts_and_other_columns(spark):
    rows = "doc_id long, text string, block int, a string, document string"
    assert alignment.alignment_scores(spark.createDataFrame([], rows), *FILES).count() == 0
    odd = [(1, None, 1, "x", "y"), (None, "one word", 2, "x", "y"), (1, "one word", 3, None, None)]
    got = alignment.alignment_scores(spark.createDataFrame(odd, rows), *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got) == [(0, 2, 4), (1, 0, 0), (1, 2, 4)]
