"""An upper bound on near-duplicate similarity, based on shingles seen in earlier documents.

A passage's similarity to any earlier passage is at most the fraction of its shingles that appear
in any earlier document. Finding those takes one group-by on shingle, regardless of how many
documents share them.

Documents have ``windows`` and ``cuts`` columns, both lists of spans from ``origin`` to ``end``.
Only positions inside a window are considered. Positions inside a cut count as seen (``held``)
without being queried.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, expr, zeroifnull

from candlelake.llm import frames
from candlelake.llm.aligned_runs import trim_runs
from candlelake.llm.words import mix64, hash_shingles

_OCCURRENCE_DTYPE = np.dtype(
    [("shingle", "<u8"), ("doc_id", "<i8"), ("position", "<i4"), ("held", "?")]
)

# Sentinel position for shingles that are not queried, only emitted for other documents to match.
_NO_QUERY_POSITION = np.iinfo(np.int32).max


def _document_span_mask(spans: pa.ListArray, doc_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions inside ``spans``, for documents starting at ``doc_offsets``."""
    rows, fields = frames.flatten_struct_lists(spans)
    bounds = (
        np.minimum(doc_offsets[rows] + fields[name], doc_offsets[rows + 1])
        for name in ("origin", "end")
    )
    return frames.span_mask(*bounds, doc_offsets[-1])


def _sort_and_mark_seen(mentions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort occurrences by shingle and set ``held`` on those seen in an earlier document.

    Also returns the start index of each shingle's group.
    """
    mentions = mentions.take(np.argsort(mentions["shingle"]))
    group_starts = frames.run_starts(mentions["shingle"])
    mentions["held"] |= mentions["doc_id"] > _min_per_run(
        mentions["doc_id"], group_starts
    )
    return mentions, group_starts


def _min_per_run(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def _combine_occurrences(mentions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine occurrences map-side and return them with their partitioning hashes.

    Only the earliest document for each shingle in a task must be partitioned by shingle. Queries
    that are already resolved can go to any bucket, so they are partitioned by document.
    """
    mentions, _ = _sort_and_mark_seen(mentions)
    mentions = mentions[
        ~mentions["held"] | (mentions["position"] != _NO_QUERY_POSITION)
    ]
    doc_hashes = mix64(mentions["doc_id"].astype(np.uint64))
    return mentions, np.where(mentions["held"], doc_hashes, mentions["shingle"])


def _reduce_occurrences(mentions: np.ndarray) -> pa.Table:
    mentions, group_starts = _sort_and_mark_seen(mentions)
    unseen_positions = np.where(
        mentions["held"], _NO_QUERY_POSITION, mentions["position"]
    )
    is_repeat = unseen_positions > _min_per_run(unseen_positions, group_starts)
    matches = mentions[
        (mentions["held"] | is_repeat) & (mentions["position"] != _NO_QUERY_POSITION)
    ]
    return pa.table({name: matches[name] for name in ("doc_id", "position", "held")})


def find_seen_shingles(
    candidates: DataFrame, documents: DataFrame, words: int
) -> DataFrame:
    """Return the previously seen (``known``) shingles of each document with ``suspect`` passages.

    Each shingle has a ``position`` and either appears in an earlier document (``held``) or repeats
    an earlier shingle in the same document. ``candidates`` should already be materialized.
    """

    def extract_occurrences(batch: pa.RecordBatch) -> np.ndarray:
        shingles = hash_shingles(batch["text"], words)
        positions = np.flatnonzero(
            _document_span_mask(batch["windows"], shingles.offsets)
        )
        rows = np.repeat(np.arange(len(batch)), shingles.counts)[positions]
        is_query = batch["asks"].to_numpy(zero_copy_only=False)[rows]
        is_query &= ~_document_span_mask(batch["cuts"], shingles.offsets)[positions]
        occurrences = np.zeros(len(positions), _OCCURRENCE_DTYPE)
        occurrences["shingle"] = shingles.values[positions]
        occurrences["doc_id"] = batch["doc_id"].to_numpy()[rows]
        occurrences["position"] = np.where(
            is_query, positions - shingles.offsets[rows], _NO_QUERY_POSITION
        )
        return occurrences

    windows_expr = (
        "transform(windows, each -> struct(each.origin, each.end)) AS windows"
    )
    texts = candidates.selectExpr(
        "doc_id", windows_expr, "cuts", "(size(suspect) > 0) IS TRUE AS asks"
    )
    texts = texts.join(frames.lookup_texts(documents, candidates), "doc_id")
    extent = array_max("windows.end") - array_min("windows.origin")
    expected_records = candidates.agg(zeroifnull(F.sum(extent))).first()[0]
    schema = "doc_id long, position int, held boolean"
    matches = frames.reduce_in_buckets(
        texts,
        _OCCURRENCE_DTYPE,
        extract_occurrences,
        _combine_occurrences,
        _reduce_occurrences,
        schema,
        expected_records,
    )
    # Repartition first to skip map-side aggregation: a bucket has few shingles per document.
    known_shingles = expr("collect_list(struct(position, held)) AS known")
    return matches.repartition("doc_id").groupBy("doc_id").agg(known_shingles)


def mark_removable_positions(
    batch: pa.RecordBatch, width: int, min_percent: int
) -> tuple[np.ndarray, ...]:
    """Concatenate documents, each up to its ``extent``, and mark positions that may be removable.

    Returns the document offsets and the mask. A passage of ``width`` shingles is a candidate if at
    least ``min_percent`` % of them are seen (``held``), ignoring repeats within the document. Each
    run of candidates is trimmed to its first and last seen shingle, and must still be at least
    ``width`` long.
    """
    # Pad by one position so runs from adjacent documents do not merge.
    doc_offsets = frames.offsets_of(batch["extent"].to_numpy() + 1)
    in_window = _document_span_mask(batch["windows"], doc_offsets)
    is_removed = _document_span_mask(batch["cuts"], doc_offsets)
    rows, known = frames.flatten_struct_lists(batch["known"])
    is_seen = is_removed & in_window
    is_new = ~is_removed
    is_seen[doc_offsets[rows] + known["position"]] = known["held"]
    is_new[doc_offsets[rows] + known["position"]] = False

    prefix_sums = (frames.offsets_of(mask) for mask in (in_window, is_seen, is_new))
    num_in_window, num_seen, num_new = (
        sums[width:] - sums[:-width] for sums in prefix_sums
    )
    starts = np.flatnonzero(
        (num_in_window == width)
        & (100 * num_seen >= min_percent * (num_seen + num_new))
    )
    return (
        doc_offsets,
        frames.span_mask(*trim_runs(starts, is_seen, width), len(is_removed))
        & ~is_removed,
    )
