"""Find maximal repeats in a set of byte strings using the LCP intervals of a suffix array.

Suffixes that share a prefix are adjacent in the suffix array. These longest-common-prefix (LCP)
intervals nest like the nodes of a suffix tree, and a single stack-based scan visits them bottom-up
(Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004). An
interval's prefix cannot be extended to the right. It is a *maximal repeat* if it cannot be extended
to the left either, because its occurrences are not all preceded by the same byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from candlelake.llm.frames import offsets_of, concat_ranges, run_starts
from candlelake.llm.words import GOLDEN_GAMMA

# Sentinel for the preceding byte at the start of a string, or when preceding bytes differ.
# It is treated as unequal to every byte and to itself.
LEFT_DIVERSE = -1

_HASHED_PER_STEP = 1 << 15
_COMPARED_PER_STEP = 1 << 12


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``width``-byte n-gram by repeatedly doubling the width."""
    hashes = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for start in range(0, len(hashes), _HASHED_PER_STEP):
        block = (
            data[start : start + _HASHED_PER_STEP + width - 1] + np.uint64(1)
        ) * GOLDEN_GAMMA
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            block = (
                (block[:-step] ^ block[:-step] >> 29) + block[step:]
            ) * GOLDEN_GAMMA
            current_width += step
        hashes[start : start + _HASHED_PER_STEP] = block
    return hashes


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """Sorted suffixes, each with its string index, start offset and preceding byte (``before``).

    ``common`` is the LCP array: ``common[i]`` is the length of the longest common prefix of
    suffixes ``i`` and ``i + 1``.
    """

    strings: np.ndarray
    starts: np.ndarray
    before: np.ndarray
    common: np.ndarray

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield each repeat's length, start rank and exclusive end rank, inner intervals first."""
        lcps = np.where(self.common >= min_length, self.common, 0).tolist()
        # Open intervals as [prefix length, start rank, byte preceding their suffixes].
        stack = [[0, 0, LEFT_DIVERSE]]
        for rank, (prev_byte, lcp) in enumerate(zip(self.before.tolist(), [*lcps, 0])):
            start_rank = rank
            while lcp < stack[-1][0]:
                length, start_rank, interval_prev_byte = stack.pop()
                prev_byte = (
                    prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
                )
                if prev_byte == LEFT_DIVERSE:
                    yield length, start_rank, rank + 1
            if lcp > stack[-1][0]:
                stack.append([lcp, start_rank, prev_byte])
            elif stack[-1][2] != prev_byte:
                stack[-1][2] = LEFT_DIVERSE


def _repeat_candidates(prefix_hashes: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Return the indices of suffixes whose prefix hash also occurs after a different byte.

    Hash collisions can only add false positives.
    """
    order = np.argsort(prefix_hashes)
    group_starts = run_starts(prefix_hashes[order])
    group_sizes = np.diff(group_starts, append=len(order))
    min_byte, max_byte = (
        ufunc.reduceat(prev_bytes[order], group_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    return order[
        np.repeat(
            (group_sizes > 1) & ((min_byte == LEFT_DIVERSE) | (min_byte != max_byte)),
            group_sizes,
        )
    ]


def _common_prefix_lengths(
    data: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    width = lengths.max(initial=0) + 1
    windows = sliding_window_view(np.pad(data, (0, width)), width)
    lcps = np.minimum(lengths[:-1], lengths[1:])
    for start in range(0, len(lcps), _COMPARED_PER_STEP):
        block = windows[positions[start : start + _COMPARED_PER_STEP + 1]]
        mismatches = block[:-1] != block[1:]
        mismatches[:, -1] = True
        block_lcps = lcps[start : start + _COMPARED_PER_STEP]
        np.minimum(block_lcps, mismatches.argmax(axis=1), out=block_lcps)
    return lcps


def build_enhanced_suffix_array(
    strings: list[bytes], is_repeated: np.ndarray, min_length: int
) -> EnhancedSuffixArray:
    """Sort the suffixes of ``strings`` that can start a maximal repeat of ``min_length`` or more.

    Every string must be at least ``min_length`` bytes long. A string flagged in ``is_repeated``
    represents several identical copies, so its full-length suffix is added twice.
    """
    text = b"".join(strings)
    offsets = offsets_of([len(string) for string in strings])
    data = np.frombuffer(text, np.uint8)
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
    positions = np.append(positions, offsets[:-1][is_repeated])
    prev_bytes = np.roll(data, 1).astype(np.int16)
    prev_bytes[offsets[:-1]] = LEFT_DIVERSE
    positions = positions[
        _repeat_candidates(
            gram_hashes(data, min_length)[positions], prev_bytes[positions]
        )
    ]

    string_idx = np.searchsorted(offsets, positions, "right") - 1
    suffixes = [
        text[start:end]
        for start, end in zip(positions.tolist(), offsets[string_idx + 1].tolist())
    ]
    order = pc.sort_indices(pa.array(suffixes, pa.large_binary())).to_numpy()
    positions, string_idx = positions[order], string_idx[order]
    lcps = _common_prefix_lengths(data, positions, offsets[string_idx + 1] - positions)
    return EnhancedSuffixArray(
        string_idx, positions - offsets[string_idx], prev_bytes[positions], lcps
    )
