"""Find long repeated byte strings in a corpus using a partitioned suffix array.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the n-gram with
the smallest hash, so equal windows have equal anchors regardless of position. Consecutive windows
with the same anchor form a *chunk*, stored in the ``piece`` column (Li et al., "Memory Efficient
Minimum Substring Partitioning", 2013).

1. Shuffle only the anchor hashes. Most chunks have a unique anchor and cannot contain a repeat.
2. Extract the remaining chunks and deduplicate them, keeping a count.
3. Bucket the chunks by anchor, so every longest-common-prefix (LCP) interval of the corpus's
   suffix array falls into one bucket. Skewed anchors are first split using longer n-grams.
4. Sort the suffixes of each bucket and scan its interval tree for maximal repeats.
5. Join the occurrences back to every copy of their chunk and merge them per document.

Short hashes are only used for partitioning; suffixes are compared byte by byte.
"""

import hashlib
from collections.abc import Callable
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    reverse,
    when,
)

from candlelake.llm import frames
from candlelake.llm.frames import Batches
from candlelake.llm.interval_tree import (
    EnhancedSuffixArray,
    build_enhanced_suffix_array,
    gram_hashes,
)
from candlelake.llm.shared_records import find_colliding_records
from candlelake.operators.joins import broadcast_if_small, skew_safe_join
from candlelake.operators.keyed import union_all
from candlelake.workspace import Materializer, pin, temporary_pins

# Number of distinct chunks a task sorts at a time. Anchors with more chunks than this are split.
MAX_BUCKET_CHUNKS = 4096

_CHUNK_FIELDS = dict(hash="<i8", doc_id="<i8", start="<i4", length="<i4", lead="<i4")
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_STEP = 1 << 16

# Each split of a skewed anchor divides the number of windows per chunk by this factor.
_SPLIT_FACTOR = 4


def _gram_length(min_bytes: int) -> int:
    """Return the n-gram length used for anchors.

    Longer n-grams are unique more often; shorter ones produce fewer chunks with less overlap.
    """
    return max(min_bytes // 4, 1)


def _find_anchored_chunks(batch: pa.RecordBatch, min_bytes: int) -> list[np.ndarray]:
    """Return the ``_CHUNK_FIELDS`` columns per chunk; ``lead`` is its anchor's byte offset."""
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = frames.offsets_of([*map(len, texts)])
    gram_length = _gram_length(min_bytes)
    results = [np.empty((3, 0), np.int64)]
    for pos in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_STEP):
        hashes = gram_hashes(
            data[pos : pos + _WINDOWS_PER_STEP + min_bytes - 1], gram_length
        )
        # Break ties by position, so the first tied n-gram in a window is its anchor.
        priorities = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = frames.sliding_minima(priorities, min_bytes - gram_length + 1)
        text_starts = offsets[(offsets >= pos) & (offsets < pos + len(minima))] - pos
        first_idx = np.union1d(frames.run_starts(minima), text_starts)
        anchors = (minima[first_idx] & _POSITION_MASK).astype(np.int64)
        results.append(
            np.stack([pos + first_idx, pos + anchors, hashes[anchors].view(np.int64)])
        )

    starts, anchors, hashes = np.hstack(results)
    rows = np.searchsorted(offsets, starts, "right") - 1
    # Both are non-decreasing, so their sum only repeats where a step boundary split a chunk.
    first_idx = frames.run_starts(anchors + rows)
    starts, anchors, hashes, rows = (
        starts[first_idx],
        anchors[first_idx],
        hashes[first_idx],
        rows[first_idx],
    )
    ends = np.minimum(
        np.append(starts, len(data))[1:] + min_bytes - 1, offsets[rows + 1]
    )
    doc_ids = batch["doc_id"].to_numpy()[rows]
    columns = hashes, doc_ids, starts - offsets[rows], ends - starts, anchors - starts
    return [column[ends - starts >= min_bytes] for column in columns]


def _extract_chunks(chunk_spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``lead`` and the bytes (``piece``) of each chunk.

    ``chunk_spans`` should already be materialized.
    """

    def slice_chunks(batches: Batches) -> Batches:
        for batch in frames.split_batches_by_text_size(batches):
            data = batch["text"].cast(pa.large_binary()).to_pylist()
            rows = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            parent_idx = batch["pieces"].value_parent_indices()
            spans = zip(
                parent_idx.to_pylist(),
                rows["start"].to_pylist(),
                rows["length"].to_pylist(),
            )
            chunks = pa.array(
                [data[row][start : start + length] for row, start, length in spans]
            )
            rows = rows.drop_columns("length").append_column("piece", chunks)
            yield rows.add_column(0, "doc_id", batch["doc_id"].take(parent_idx))

    return (
        chunk_spans.groupBy("doc_id")
        .agg(expr("collect_list(struct(start, lead, length)) AS pieces"))
        .join(frames.lookup_texts(texts, chunk_spans), "doc_id")
        .mapInArrow(slice_chunks, "doc_id long, start int, lead int, piece binary")
    )


def _split_into_bands(chunks: DataFrame, min_bytes: int, band_width: int) -> DataFrame:
    """Split chunks by grouping their windows into bands of distance from the anchor.

    ``key`` hashes the bytes common to all windows in a band, so narrower bands hash more bytes.
    With a ``band_width`` of 1 it covers the whole chunk, so each key has one distinct chunk.
    """
    bands_expr = f"sequence((lead - length(piece) + {min_bytes}) div {band_width}, lead div {band_width})"
    return (
        chunks.withColumn("band", explode(expr(bands_expr)))
        .withColumn("core", expr(f"int(lead - band * {band_width})"))
        .withColumn("skipped", expr(f"greatest(core - {band_width - 1}, 0)"))
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "lead - skipped AS lead",
            f"substr(piece, skipped + 1, core - skipped + {min_bytes}) AS piece",
            f"xxhash64(band, substr(piece, core + 1, {min_bytes - band_width + 1})) AS key",
        )
        .withColumn("digest", expr("substr(unhex(sha2(piece, 256)), 1, 16)"))
    )


def _build_keyed_chunks(
    documents: DataFrame, min_bytes: int, max_chunks: int, materialize: Materializer
) -> DataFrame:
    """Return all chunks that may contain a repeat, at most ``max_chunks`` distinct per ``key``."""
    if min(min_bytes, max_chunks) < 1:
        raise ValueError(
            "A repeat has at least one byte, and a bucket at least one piece."
        )
    texts = documents.filter("doc_id IS NOT NULL")
    candidates = find_colliding_records(
        texts, _CHUNK_FIELDS, partial(_find_anchored_chunks, min_bytes=min_bytes)
    )
    chunks = _extract_chunks(materialize(candidates.drop("hash")), texts)
    unskewed_dfs = []
    band_width = min_bytes - _gram_length(min_bytes) + 1
    while True:
        chunks = materialize(_split_into_bands(chunks, min_bytes, band_width))
        distinct_counts = chunks.groupBy("key").agg(
            count_distinct("digest").alias("kinds")
        )
        skewed_keys = materialize(
            distinct_counts.filter(F.col("kinds") > max_chunks).select("key")
        )
        if not (num_skewed := skewed_keys.count()):
            return union_all(*unskewed_dfs, chunks)
        skewed_keys = broadcast_if_small(skewed_keys, num_skewed)
        unskewed_dfs.append(chunks.join(skewed_keys, "key", "left_anti"))
        chunks = chunks.join(skewed_keys, "key", "left_semi")
        band_width = -(-band_width // _SPLIT_FACTOR)


def _find_spans_per_bucket(
    chunks: DataFrame,
    min_bytes: int,
    max_chunks: int,
    find_spans: Callable[[EnhancedSuffixArray, list[bytes], int], dict],
    *extra_fields: str,
) -> DataFrame:
    """Apply ``find_spans`` to each bucket's suffix array and return spans by chunk ``digest``."""

    def scan_bucket(bucket: pa.Table) -> pa.Table:
        strings = bucket["piece"].to_pylist()
        suffixes = build_enhanced_suffix_array(
            strings, bucket["count"].to_numpy() > 1, min_bytes
        )
        spans = find_spans(suffixes, strings, min_bytes)
        return pa.table({"digest": bucket["digest"].take(spans.pop("string")), **spans})

    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        parallelism,
        chunks.agg(approx_count_distinct("digest")).first()[0] // max_chunks,
    )
    return (
        chunks.groupBy("key", "digest", "piece")
        .count()
        .withColumn("key", pmod("key", lit(num_buckets)))
        .groupBy("key")
        .applyInArrow(
            scan_bucket,
            ", ".join(["digest binary, offset long, length long", *extra_fields]),
        )
    )


def _covered_spans(
    suffixes: EnhancedSuffixArray, strings: list[bytes], min_bytes: int
) -> dict:
    """Return the spans of each string that are covered by maximal repeats."""
    max_lengths = np.zeros(len(suffixes.starts), np.int64)
    for length, start_rank, end_rank in reversed(
        [*suffixes.maximal_repeats(min_bytes)]
    ):
        max_lengths[start_rank:end_rank] = length
    stride = max(map(len, strings)) + 1
    starts = (suffixes.strings * stride + suffixes.starts)[max_lengths > 0]
    ends = np.sort(starts + max_lengths[max_lengths > 0])
    starts.sort()
    first_idx = np.flatnonzero(starts > np.append(-1, ends)[:-1])
    lengths = ends[np.append(first_idx, len(ends))[1:] - 1] - starts[first_idx]
    string_idx, offsets = np.divmod(starts[first_idx], stride)
    return {"string": string_idx, "offset": offsets, "length": lengths}


def _repeat_occurrences(
    suffixes: EnhancedSuffixArray, strings: list[bytes], min_bytes: int
) -> dict:
    """Return all occurrences of each maximal repeat, identified by the digest of its bytes."""
    repeats = np.array([*suffixes.maximal_repeats(min_bytes)], np.int64).reshape(-1, 3)
    lengths, start_ranks, end_ranks = repeats.T
    representatives = zip(
        suffixes.strings[start_ranks], suffixes.starts[start_ranks], lengths
    )
    digests = [
        hashlib.sha256(strings[row][start : start + size]).digest()
        for row, start, size in representatives
    ]
    ranks = frames.concat_ranges(start_ranks, end_ranks - start_ranks)
    repeat_idx = np.repeat(np.arange(len(repeats)), end_ranks - start_ranks)
    # Deduplicate, because a repeated string appears twice in the suffix array.
    occurrences = np.unique(
        [repeat_idx, suffixes.strings[ranks], suffixes.starts[ranks]], axis=1
    )
    part_ids = pa.array(digests, pa.binary()).take(occurrences[0])
    return {
        "string": occurrences[1],
        "offset": occurrences[2],
        "length": lengths[occurrences[0]],
        "part": part_ids,
    }


def _with_run_id(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Add a ``run`` id shared by overlapping or adjacent ``start``/``end`` spans in a partition."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", F.col("start") > prev_max_end)
    return flagged.withColumn("run", count_if("after_gap").over(window_spec)).drop(
        "after_gap"
    )


def _merge_adjacent_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge repeats from adjacent chunks whose occurrences have the same ``pattern``.

    A merged repeat is identified by its pattern and ``origin``, the minimum occurrence start.
    """
    occurrences = skew_safe_join(
        occurrences,
        occurrences.groupBy("part").agg(F.min("place").alias("start")),
        "part",
    )
    parts = occurrences.groupBy("part", "start", expr("start + length AS end")).agg(
        count("*").alias("occurrences"),
        expr("bit_xor(xxhash64(doc_id, place - start)) AS pattern"),
    )
    runs = _with_run_id(parts, "pattern").groupBy("pattern", "run", "occurrences")
    repeats = runs.agg(
        expr("min(start) AS origin"),
        expr("min_by(part, start) AS part"),
        expr("max(end) - min(start) AS length"),
    )
    positions = occurrences.selectExpr("part", "doc_id", "place AS start")
    return skew_safe_join(positions, repeats, "part").drop("part", "run")


def _extend_repeats(
    repeats: DataFrame, documents: DataFrame, max_extension: int
) -> DataFrame:
    """Extend materialized repeats by up to ``max_extension`` bytes per side while all copies match.

    The common prefix of all surrounding contexts equals that of their minimum and maximum, so only
    those two are compared.
    """

    @arrow_udf("long")
    def common_prefix_bytes(min_hex: pa.Array, max_hex: pa.Array) -> pa.Array:
        pairs = zip(min_hex.to_pylist(), max_hex.to_pylist())
        return pa.array([len(commonprefix(pair)) // 2 for pair in pairs], pa.int64())

    left_expr = f"substr(binary(text), greatest(start - {max_extension}, 0) + 1, least(start, {max_extension}))"
    right_expr = f"substr(binary(text), start + length + 1, {max_extension})"
    contexts = {
        "back": reverse(F.hex(expr(left_expr))),
        "ahead": F.hex(expr(right_expr)),
    }
    extensions = (
        repeats.join(frames.lookup_texts(documents, repeats), "doc_id")
        .groupBy("pattern", "origin", "length")
        .agg(
            *(
                common_prefix_bytes(F.min(col), F.max(col)).alias(name)
                for name, col in contexts.items()
            )
        )
    )
    return skew_safe_join(
        repeats, extensions, "pattern", "origin", "length"
    ).selectExpr(
        *(
            "pattern",
            "origin - back AS origin",
            "occurrences",
            "doc_id",
            "start - back AS start",
        ),
        *(
            "length + back + ahead AS length",
            f"{max_extension} IN (back, ahead) AS may_grow",
        ),
    )


def maximal_repeats(
    documents: DataFrame, min_bytes: int = 200, bucket_pieces: int = MAX_BUCKET_CHUNKS
) -> DataFrame:
    """Find maximal repeats of at least ``min_bytes`` bytes, with one row per occurrence.

    Returns ``repeat_id``, ``length``, the number of ``occurrences``, ``doc_id`` and ``start`` (a
    zero-based UTF-8 byte offset). Repeats found within chunks are merged and extended until their
    occurrences differ, so every repeated window has a group with exactly its occurrences. A repeat
    can only be omitted if it is a chain of overlapping groups that each occur more often than it.

    Large clusters of near duplicates produce very many groups. Use ``repeated_spans`` to get only
    the spans they cover, and see its docstring for how input rows are handled.
    """
    documents = frames.deduplicate_by_id(frames.select_id_and_text(documents))
    with temporary_pins(documents.sparkSession) as materialize:
        chunks = _build_keyed_chunks(documents, min_bytes, bucket_pieces, materialize)
        chunk_repeats = _find_spans_per_bucket(
            chunks, min_bytes, bucket_pieces, _repeat_occurrences, "part binary"
        )
        occurrences = chunks.join(chunk_repeats, "digest")
        occurrences = materialize(
            occurrences.selectExpr(
                "part", "length", "doc_id", "start + offset AS place"
            )
        )
        pending, finished_dfs, max_extension = (
            materialize(_merge_adjacent_repeats(occurrences)),
            [],
            min_bytes,
        )
        while not finished_dfs or not pending.isEmpty():
            extended = materialize(_extend_repeats(pending, documents, max_extension))
            finished_dfs.append(extended.filter("NOT may_grow"))
            pending, max_extension = extended.filter("may_grow"), 8 * max_extension
        repeats = union_all(*finished_dfs).selectExpr(
            "xxhash64(pattern, origin) AS repeat_id",
            "length",
            "occurrences",
            "doc_id",
            "start",
        )
        return pin(repeats.distinct())


def _find_repeated_spans(
    documents: DataFrame, min_bytes: int, bucket_pieces: int
) -> DataFrame:
    with temporary_pins(documents.sparkSession) as materialize:
        chunks = _build_keyed_chunks(documents, min_bytes, bucket_pieces, materialize)
        chunk_spans = materialize(
            _find_spans_per_bucket(chunks, min_bytes, bucket_pieces, _covered_spans)
        )
        spans = chunks.join(chunk_spans, "digest").selectExpr(
            "doc_id", "start + offset AS start", "start + offset + length AS end"
        )
        runs = _with_run_id(spans, "doc_id").groupBy("doc_id", "run")
        return pin(
            runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
                "run"
            )
        )


def repeated_spans(
    documents: DataFrame, min_bytes: int = 200, bucket_pieces: int = MAX_BUCKET_CHUNKS
) -> DataFrame:
    """Find the maximal spans covered by ``min_bytes``-byte substrings that occur more than once.

    Returns ``doc_id``, ``start`` and ``end`` (exclusive) in UTF-8 bytes. The other occurrence may
    be in the same document and may overlap, but matches never cross a document boundary.

    Null, empty and short texts produce no spans, and long texts are searched in full. Rows are
    deduplicated by id, keeping the lexicographically greatest text; rows with a null id are
    excluded. Empty input gives an empty result, and other columns are ignored.
    """
    return _find_repeated_spans(
        frames.deduplicate_by_id(frames.select_id_and_text(documents)),
        min_bytes,
        bucket_pieces,
    )


def _remove_spans() -> Column:
    """Return the bytes of ``text`` outside its sorted ``spans``, or null if ``spans`` is null."""

    def strip_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(
            texts.cast(pa.large_binary()).to_pylist(),
            starts.to_pylist(),
            ends.to_pylist(),
        )
        cleaned = [
            span_starts
            and b"".join(
                text[start:end]
                for start, end in zip([0, *span_ends], [*span_starts, None])
            )
            for text, span_starts, span_ends in rows
        ]
        return pa.array(cleaned, pa.binary())

    return frames.apply_text_udf(strip_spans, "binary", "spans.start", "spans.end")


def remove_byte_repeats(
    documents: DataFrame, min_bytes: int = 200, bucket_pieces: int = MAX_BUCKET_CHUNKS
) -> DataFrame:
    """Remove every occurrence of each repeat from the documents, including the first.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (see ``repeated_spans``) and the ``kept``
    bytes. ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null texts are treated as empty, rows are deduplicated by id, and rows with a null id keep their
    full text. Empty input gives an empty result, and other columns are ignored.
    """
    documents = frames.deduplicate_by_id(frames.select_id_and_text(documents))
    spans = _find_repeated_spans(documents, min_bytes, bucket_pieces)
    sorted_spans = expr("sort_array(collect_list(struct(start, end))) AS spans")
    spans_by_doc = spans.groupBy("doc_id").agg(sorted_spans)
    return (
        documents.join(
            broadcast_if_small(spans_by_doc, spans.count()), "doc_id", "left"
        )
        .withColumn("whole", F.col("text").cast("binary"))
        # Only send texts with spans to remove through the Python UDF.
        .withColumn("text", when(isnotnull("spans"), F.col("text")))
        .select(
            "doc_id",
            F.length("whole").cast("long").alias("n_bytes"),
            coalesce("spans", array()).alias("spans"),
            coalesce(_remove_spans(), "whole").alias("kept"),
        )
    )
