"""Language profiles of texts with very many different letters."""

from __future__ import annotations

import tracemalloc

import numpy as np

from ordercraft.llm.language import DIMENSIONS, TrigramVectors, letter_vector


def test_bundles_sum_the_bound_vectors_of_all_trigrams():
    expected = np.zeros(DIMENSIONS)
    for trigram in (" ab", "abc", "bc "):
        bound = np.ones(DIMENSIONS)
        for place, letter in enumerate(trigram):
            bound *= np.roll(letter_vector(ord(letter)), place)
        expected += bound
    assert np.allclose(TrigramVectors().bundles(["abc"])[0], expected / np.linalg.norm(expected), atol=1e-5)


def test_memory_does_not_grow_with_the_different_letters_of_a_text():
    text = "".join(map(chr, range(0x4E00, 0x9FFF))) + "".join(map(chr, range(0x20000, 0x2A6DF)))
    vectors = TrigramVectors()
    tracemalloc.start()
    bundle = vectors.bundles([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert abs(np.linalg.norm(bundle[0]) - 1) < 1e-3
    assert peak < 500 << 20


def test_many_texts_with_different_trigrams_take_little_memory():
    rng = np.random.default_rng(3)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 60))) for _ in range(256)]
    vectors = TrigramVectors()
    vectors.bundles(["warm"])
    tracemalloc.start()
    vectors.bundles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
