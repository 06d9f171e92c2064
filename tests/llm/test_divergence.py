"""Divergence of sources against a plain version of its definition; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ordercraft.llm.divergence import count_terms, radix_order, shares, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ROWS = "doc_id long, text string, lang string, source string, rank int, value string"


def expected(docs: list[tuple], top: int = 200) -> set[tuple]:
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    rows = set()
    for lang in holding:
        kept = [t for t, n in holding[lang].items() if n >= 3]
        own = {source: counts[lang, source] for of, source in counts if of == lang}

        def share(count: Counter) -> dict:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        q_all = share(sum(own.values(), Counter()))
        p_of = {source: share(count) for source, count in own.items()}
        for source, p in p_of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in p_of.items() if other != source]
            terms = [(-((p[t] - q_all[t]) ** 2 // q_all[t]), t.encode()) for t in kept if own[source][t] and p[t] > q_all[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return rows


def test_results_equal_the_definition(spark):
    draw = random.Random(7)
    words = ["a", "Bee", "bee", "eightlet", "ninelette", "sixteenletterswo", "seventeenletterss", "É", "é", "straße", "中文" * 30,
             "x" * 4000, "X" * 4000, "don't", "3rd", "ſ", "K"] + ["".join(draw.choices("abcxyzäЖ", k=draw.randint(1, 20))) for _ in range(300)]
    docs = [(i, draw.choice([" ", "\n", "\0", "_1"]).join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=draw.randint(0, 80))),
             draw.choice(["en", "de", None, ""]), draw.choice(["s0", "s0", "s0", "s1", "S2", None, "ß"]), i, "v") for i in range(400)]
    docs += [(900, None, "en", "s1", 1, None), (901, "once", "rare", "s0", 1, None), (902, "", "rare", "s1", 1, None), docs[3], docs[3]]
    got = source_divergence(spark.createDataFrame(docs, ROWS).repartition(5), top_terms=40).collect()
    assert len(got) == len(set(got))
    assert {(r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in got} == expected(docs, 40)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], ROWS)).count() == 0


def test_radix_order_is_that_of_a_stable_sort():
    draw = np.random.default_rng(2)
    words = [draw.integers(0, 4, 1000, np.uint64) << np.uint64(50), draw.integers(0, 2**64, 1000, np.uint64) >> np.uint64(45)]
    assert radix_order(words).tolist() == np.lexsort((words[1], words[0])).tolist()


def test_counts_of_occurrences_and_documents():
    found = {}
    for terms, group, n, n_docs in count_terms([b"to be or not to BE", b"to", b"to go"], np.array([0, 0, 1])):
        found |= {(t, g): (a, b) for t, g, a, b in zip(terms.to_pylist(), group.tolist(), n.tolist(), n_docs.tolist())}
    assert found == {("to", 0): (3, 2), ("be", 0): (2, 1), ("or", 0): (1, 1), ("not", 0): (1, 1), ("to", 1): (1, 1), ("go", 1): (1, 1)}


def test_shares_of_great_counts_are_exact():
    cases = [(1, 3), (2**52, 2**52 + 1), (7, 7), (123456789012345, 4503599627370496)]
    got = shares(np.array([a for a, _ in cases]), np.array([b for _, b in cases]))
    assert got.tolist() == [1 + 10**9 * a // b for a, b in cases]
