"""Vectorised Jaccard comparison of passages in aligned sequences of 32-bit shingle hashes."""

import numpy as np

from candlelake.llm.frames import offsets_of, span_coverage_counts

_POSITION_BITS = 31


def is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` found in ``members``, which must not be empty."""
    members = np.sort(members)
    return members.take(members.searchsorted(values), mode="clip") == values


def _count_distinct_per_passage(width: int, *arrays: np.ndarray) -> np.ndarray:
    """Count the distinct shingles in the union of the ``arrays``' passages, per row and start."""
    num_rows, length = arrays[0].shape
    keys = [
        array.astype(np.int64) << _POSITION_BITS | np.arange(length) for array in arrays
    ]
    keys = np.sort(np.hstack(keys), axis=1)
    # Each pair of consecutive occurrences of a shingle lowers a passage's distinct count by one.
    row, col = np.nonzero(np.diff(keys, axis=1) < width)
    prev_pos, next_pos = (
        keys[row, idx] & (1 << _POSITION_BITS) - 1 for idx in (col, col + 1)
    )
    start = row * length + np.maximum(next_pos - width + 1, 0)
    end = row * length + prev_pos + 1
    duplicate_counts = span_coverage_counts(start, end, num_rows * length).reshape(
        num_rows, length
    )
    return len(arrays) * width - duplicate_counts[:, : length - width + 1]


def similar_passage_mask(
    query: np.ndarray, candidates: np.ndarray, width: int, threshold_pct: int
) -> np.ndarray:
    """Flag passages whose Jaccard similarity reaches ``threshold_pct``, per candidate and start."""
    union = _count_distinct_per_passage(
        width, np.broadcast_to(query, candidates.shape), candidates
    )
    sizes = _count_distinct_per_passage(
        width, query[None]
    ) + _count_distinct_per_passage(width, candidates)
    return 100 * (sizes - union) >= threshold_pct * union


def _merge_passages(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent passages at sorted ``starts``; return run starts and ends."""
    breaks = np.flatnonzero(starts[1:] - starts[:-1] > width)
    return (
        np.append(starts[:1], starts[breaks + 1]),
        np.append(starts[breaks], starts[-1:]) + width,
    )


def trim_runs(
    starts: np.ndarray, shared_mask: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Trim merged runs to their first and last shared position; drop any shorter than ``width``."""
    positions = np.flatnonzero(shared_mask)
    begins, ends = map(positions.searchsorted, _merge_passages(starts, width))
    begins, ends = (
        positions[begins[ends > begins]],
        positions[ends[ends > begins] - 1] + 1,
    )
    return begins[ends - begins >= width], ends[ends - begins >= width]


def find_similar_runs(
    query: np.ndarray,
    candidate: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold_pct: int,
) -> list[tuple[int, int]]:
    """Find the runs of ``query`` covered by passages similar to the aligned ``candidate``.

    The passages at ``starts`` are compared by Jaccard similarity. Each run is trimmed to its first
    and last shared shingle, dropped if it is then shorter than ``width``, and returned as a
    half-open ``(start, end)`` range.
    """
    is_equal, runs = query == candidate, []
    if len(starts) and not is_equal.all():
        sorted_hashes = np.sort(np.append(query, candidate[~is_equal]))
        if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
            starts = starts[
                similar_passage_mask(query, candidate[None], width, threshold_pct)[
                    0, starts
                ]
            ]
        else:
            # No shingle occurs at two positions, so the intersection is just the aligned matches.
            prefix_sums = offsets_of(is_equal)
            intersection = prefix_sums[starts + width] - prefix_sums[starts]
            starts = starts[
                100 * intersection >= threshold_pct * (2 * width - intersection)
            ]
    for start, end in zip(*_merge_passages(starts, width)):
        if not (is_equal[start] and is_equal[end - 1]):
            shared_positions = start + np.flatnonzero(
                is_in(query[start:end], candidate[start:end])
            )
            start = shared_positions[0]
            end = shared_positions[-1] + 1
        if end - start >= width:
            runs.append((start, end))
    return runs
