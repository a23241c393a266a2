"""Sets that link must always share a key, or the similarity join would lose them."""

import numpy as np
import pytest

from marquee.llm.jaccard import links_within, meeting_keys
from marquee.llm.words import hash_words


def left_over(grams, percent, order):
    """Keys of a set after it has given up what it can spare."""
    keys, families = meeting_keys(grams, percent)
    rank = np.lexsort((keys ^ order, families))
    keys, families = keys[rank], families[rank]
    place = np.arange(len(keys)) - np.searchsorted(families, families)
    return keys[place >= (families & 0xFFFFFFFF)]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_key(percent):
    draw = np.random.default_rng(3)
    linked = 0
    for _ in range(4000):
        size = int(draw.choice([3, 5, 8, 12, 20, 40, 90, 300, 1500], p=[0.12] * 8 + [0.04]))
        first = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        gone = int(draw.integers(0, max(1, size * (100 - percent) // 100) + 1))
        second = np.unique(np.append(draw.permutation(first)[gone:], draw.integers(0, 2**64, int(draw.integers(0, gone + 1)), dtype=np.uint64)))
        both = len(np.intersect1d(first, second))
        if 100 * both >= percent * len(np.union1d(first, second)) and both < max(len(first), len(second)):
            linked += 1
            order = draw.integers(0, 2**64, dtype=np.uint64)
            assert len(np.intersect1d(left_over(first, percent, order), left_over(second, percent, order)))
    assert linked > 300


def test_very_large_sets_link_at_exactly_the_limit():
    grams = np.arange(745_690, dtype=np.uint64)
    assert links_within([grams, grams[:671_121]], 90) == [(0, 1)]
    assert links_within([grams, grams[:671_120]], 90) == []


def test_patterned_words_have_hashes_of_their_own():
    first = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    text = f"{first} {first.translate({97: 98, 98: 97})} {first}".encode()
    hashes, _ = hash_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert len(hashes) == 3
    assert hashes[0] == hashes[2] != hashes[1]
