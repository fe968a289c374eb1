"""Compact windows: all passages of a text that share a min-hash, in three numbers.

In the Cartesian tree of a text's token hashes, a node is the least hash of its subtree. Every
passage that lies between the subtree's ends ``left`` and ``right`` and holds the node's ``pivot``
therefore has the same min-hash. Only subtrees as wide as the shortest passage of interest matter,
and ``n`` tokens have about ``2 n / width`` of those (Peng, Wang and Deng, "Near-Duplicate Sequence
Search at Scale for Large Language Model Memorization Evaluation", SIGMOD 2023).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlelake.llm.frames import concat_ranges, run_starts, sliding_minima
from candlelake.llm.shared_records import find_colliding_records
from candlelake.llm.words import HashSequences, odd_multipliers, hash_shingles

_WINDOW_FIELDS = dict(
    min_hash="<i8", doc_id="<i8", pivot="<i4", first="<i4", last="<i4", tied="?"
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _previous_smaller_indices(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The index of the nearest earlier and smaller value of the same text, or -1."""
    nearest = np.arange(len(values)) - 1
    nearest[run_starts(texts)] = -1
    searching = np.arange(len(values))
    while len(searching):
        tried = nearest[searching]
        searching = searching[(tried >= 0) & (values[tried] > values[searching])]
        nearest[searching] = nearest[nearest[searching]]
    return nearest


def find_wide_subtrees(tokens: HashSequences, width: int) -> tuple[np.ndarray, ...]:
    """The text, left end, pivot and right end of each subtree of ``width`` tokens or more.

    Tokens are ordered by the upper half of their hash and then by position. A subtree is that wide
    exactly if its root is the least of some ``width`` consecutive tokens. Its ends lie next to
    its nearest ancestors on either side, which are wide too, so the lower tree is never built.
    """
    priorities = tokens.values & ~_POSITION_MASK | np.arange(
        len(tokens.values), dtype=np.uint64
    )
    starts = concat_ranges(
        tokens.offsets[:-1], np.maximum(tokens.counts - width + 1, 0)
    )
    roots = sliding_minima(priorities, width)[starts]
    roots = roots[run_starts(roots)]
    pivots = (roots & _POSITION_MASK).astype(np.int64)
    texts = np.searchsorted(tokens.offsets, pivots, "right") - 1

    before = _previous_smaller_indices(roots, texts)
    after = _previous_smaller_indices(roots[::-1], texts[::-1])[::-1]
    begin = tokens.offsets[texts]
    left = np.where(before >= 0, pivots[before] + 1, begin)
    right = np.where(after >= 0, pivots[::-1][after], tokens.offsets[texts + 1]) - 1
    return texts, left - begin, pivots - begin, right - begin


def _extract_windows(
    batch: pa.RecordBatch, words: int, width: int, multipliers: np.ndarray
) -> list:
    shingles = hash_shingles(batch["text"], words)
    ids = batch["doc_id"].to_numpy()
    found = []
    for multiplier in multipliers:
        tokens = HashSequences(shingles.values * multiplier, shingles.offsets)
        texts, left, pivot, right = find_wide_subtrees(tokens, width)
        min_hashes = tokens.values[tokens.offsets[texts] + pivot].view(np.int64)
        low = np.maximum(left, pivot - width + 1)
        high = np.minimum(pivot, right - width + 1)
        # In repetitive text every token can be a root. Neighbours with one hash become one window.
        heads = run_starts(min_hashes + texts)
        tails = np.append(heads, len(texts))[1:] - 1
        reach = low[heads] - pivot[heads], high[tails] - pivot[heads]
        found.append(
            [min_hashes[heads], ids[texts[heads]], pivot[heads], *reach, tails > heads]
        )
    return [np.concatenate(column) for column in zip(*found)]


def find_colliding_windows(
    texts: DataFrame, words: int, width: int, hashes: int, seed: int
) -> DataFrame:
    """The compact windows of all ``texts``, under several hashes, whose min-hash is not unique.

    Tokens are shingles of ``words`` words. A window holds the passages of ``width`` tokens that
    start from ``first`` to ``last`` tokens after its ``pivot``, and is ``tied`` if it has further
    pivots. Most windows are unique and never become rows.
    """
    extract = partial(
        _extract_windows,
        words=words,
        width=width,
        multipliers=odd_multipliers(hashes, seed),
    )
    return find_colliding_records(texts, _WINDOW_FIELDS, extract)
