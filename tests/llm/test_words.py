"""Tests comparing word hashes, shingle hashes and compact windows with pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake.llm.compact_windows import find_wide_subtrees
from candlelake.llm.frames import offsets_of
from candlelake.llm.words import HashSequences, hash_shingles
from tests.llm.samples import get_shingles

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
    "eightchr",
    "😀",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(pa.array(texts), width)
    expected = [get_shingles(text, width) for text in texts]
    assert hashes.counts.tolist() == [len(shingles) for shingles in expected]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes.values))
        == len(set(zip(all_shingles, hashes.values)))
    )


def test_minhash_estimates_jaccard_similarity():
    texts = [" ".join(map(str, range(start, start + 304))) for start in (0, 100)]
    empty, first, second = hash_shingles(pa.array(["", *texts]), 5).min_hashes(
        4000, seed=1
    )
    assert not empty.any()
    assert abs((first == second).mean() - 0.5) < 0.03


def cartesian_subtrees(tokens, left, right, width):
    if right - left + 1 >= width:
        pivot = min(range(left, right + 1), key=tokens.__getitem__)
        yield from cartesian_subtrees(tokens, left, pivot - 1, width)
        yield left, pivot, right
        yield from cartesian_subtrees(tokens, pivot + 1, right, width)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=60), min_size=1), st.integers(1, 9)
)
def test_compact_windows_match_wide_cartesian_subtrees(texts, width):
    values = np.array([token << 32 for tokens in texts for token in tokens], np.uint64)
    actual = find_wide_subtrees(
        HashSequences(values, offsets_of([len(tokens) for tokens in texts])), width
    )
    assert list(zip(*actual)) == [
        (text_index, *subtree)
        for text_index, tokens in enumerate(texts)
        for subtree in cartesian_subtrees(tokens, 0, len(tokens) - 1, width)
    ]
