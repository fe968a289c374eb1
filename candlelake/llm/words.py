"""Vectorized hashing of words and word shingles into flat arrays of 64-bit hashes.

Texts are tokenized on ASCII whitespace, and only ASCII letters are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from candlelake.llm.frames import offsets_of, concat_ranges, run_starts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which defines a permutation of the hash space."""
    return np.random.default_rng(seed).integers(
        0, 2**64, count, np.uint64
    ) | np.uint64(1)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[shift : shift + num_windows]
    return mix64(window_hashes)


@dataclass(frozen=True)
class HashSequences:
    """A ragged array of hashes, where text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:-1])

    def sets(self) -> list[np.ndarray]:
        """Return the sorted distinct hashes of each text."""
        return [
            sorted_hashes[run_starts(sorted_hashes)]
            for sorted_hashes in map(np.sort, self.each())
        ]

    def min_hashes(self, num_hashes: int, seed: int) -> np.ndarray:
        """Return a MinHash signature of ``num_hashes`` 32-bit values per text; zeros if empty."""
        has_hashes = self.counts > 0
        values = self.values.astype(np.uint32)
        starts = self.offsets[:-1][has_hashes]
        multipliers = odd_multipliers(num_hashes, seed).astype(np.uint32)
        signatures = np.zeros((len(has_hashes), num_hashes), np.uint32)
        signatures[has_hashes] = np.column_stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return signatures


def find_word_boundaries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in UTF-8 ``data``."""
    byte_values = np.frombuffer(data, np.uint8)
    is_word_byte = np.zeros(len(byte_values) + 2, bool)
    is_word_byte[1:-1] = (byte_values != 0x20) & (
        (byte_values < 0x09) | (byte_values > 0x0D)
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: pa.Array | pa.ChunkedArray) -> HashSequences:
    """Hash each word of ``texts`` in eight-byte chunks. ``texts`` must not contain nulls."""
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([*encoded_texts, b" " * 8]).lower()
    starts, ends = find_word_boundaries(data)
    offsets = np.searchsorted(
        starts, offsets_of([len(text) + 1 for text in encoded_texts])
    )

    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    positions = np.repeat(starts, chunk_counts) + chunk_offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_lengths = np.minimum(np.repeat(ends, chunk_counts) - positions, 8)
    chunks = uint64_view[positions] & _LOW_BYTE_MASKS[chunk_lengths]
    chunk_hashes = mix64(
        chunks + (chunk_offsets + chunk_lengths).astype(np.uint64) * GOLDEN_GAMMA
    )
    return HashSequences(
        np.add.reduceat(chunk_hashes, offsets_of(chunk_counts)[:-1]), offsets
    )


def hash_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> HashSequences:
    """Hash each shingle of ``width`` consecutive words in each text, in order.

    A text with fewer words produces a single shingle, and a text without words produces none.
    """
    word_hashes = hash_words(texts)
    padded_counts = np.where(
        word_hashes.counts > 0, np.maximum(word_hashes.counts, width), 0
    )
    padded_offsets = offsets_of(padded_counts)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_hashes.counts)] = (
        word_hashes.values
    )
    shingle_counts = np.maximum(padded_counts - width + 1, 0)
    return HashSequences(
        rolling_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ],
        offsets_of(shingle_counts),
    )
