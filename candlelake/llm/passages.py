"""Detect and remove exact and near-duplicate passages across documents.

1. Match each compact window to the earliest window with the same min-hash. This keeps the match
   count linear: a passage shared by a million documents produces only a million matches.
2. Use an interval join to keep the passages for which enough hashes match the same earlier passage.
3. Verify these candidates by comparing their shingles.
4. Fall back to exact fingerprints so that no exact duplicate is missed. This covers two cases: the
   earliest window of a min-hash may belong to only a fragment of a passage, which prevents the full
   copies from matching each other, and windows in repetitive text cannot be aligned.
5. Run a second pass for near duplicates, whose source can also be masked by a fragment or a less
   similar variant. A linear scan finds the shingles that occur in any earlier document, which prunes
   all but a few unresolved passages. Their windows are merged with adjacent ones and compared with
   the other earlier windows of the same min-hashes, until they are covered or no candidates remain.

A passage is identified by its *start*, the position of its first shingle. Intervals of starts are
inclusive at both ends.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from candlelake.functions.evaluation import projection_barrier
from candlelake.llm import frames
from candlelake.llm.aligned_runs import (
    is_in,
    find_similar_runs,
    similar_passage_mask,
    trim_runs,
)
from candlelake.llm.compact_windows import find_colliding_windows
from candlelake.llm.frames import Batches
from candlelake.llm.held_shingles import find_seen_shingles, mark_removable_positions
from candlelake.llm.words import rolling_hashes, hash_shingles, find_word_boundaries
from candlelake.operators.joins import broadcast_if_small, skew_safe_join
from candlelake.workspace import Materializer, pin, spilled, temporary_pins

_WINDOW_KEYS = ["crowd", "doc_id", "pivot"]
_INTERVALS_TYPE = "array<struct<low: int, high: int>>"
_PASSAGE_TYPE = pa.struct(
    {"first_word": pa.int32(), "end_word": pa.int32(), "source_id": pa.int64()}
)
_VERIFICATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "lows": pa.list_(pa.int32()),
        "highs": pa.list_(pa.int32()),
        "fingerprints": pa.list_(pa.int64()),
    }
)

# 32-bit hashes are enough to distinguish the shingles of two passages.
_SHORT_HASH_DTYPE = np.uint32

_REQUESTS_PER_ROW = 256
_CANDIDATES_PER_STEP = 64

# Windows are merged if their earliest matches fall in the same segment of this many shingles.
_SEGMENT_SHINGLES = 512

# Target number of excerpt shingles per block of windows.
_BLOCK_SHINGLES = 1 << 19
# Unresolved windows dominate the runtime, so they are weighted by this factor when sizing their blocks.
_UNRESOLVED_WEIGHT = 4


@dataclass(frozen=True)
class PassageDedupConfig:
    """Similarity thresholds and MinHash settings for passage deduplication.

    Two runs of ``min_words`` words are duplicates if their sets of ``shingle_words``-word shingles
    are at least ``percent`` % similar. They are compared if ``agreeing`` of ``hashes`` min-hashes match.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 6
    agreeing: int = 2
    seed: int = 0

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def margin(self) -> int:
        """Number of context shingles on each side of a window, so a run can reach the minimum length."""
        return self.width + self.width * (100 - self.percent) // 100


def _match_windows(windows: DataFrame) -> DataFrame:
    """Match each window to the earliest with its min-hash, grouped by document, source and shift.

    ``own`` lists the starts that have a matched window's min-hash, and ``both`` those for which the
    shifted source passage has it too. An earliest window matches itself only if a tied window
    shares its min-hash. ``crowded`` lists the starts of all windows whose min-hash occurs in three
    or more windows, along with the source ``segment`` that contains the earliest one.
    """
    earliest_windows = windows.groupBy("min_hash").agg(
        F.min(struct("doc_id", "pivot", "first", "last")).alias("earliest"),
        bool_or("tied").alias("any_tied"),
        expr("count(*) > 2 AS is_crowded"),
    )

    def collect_structs_where(fields: str, condition: str) -> Column:
        return expr(f"collect_list(struct({fields})) FILTER (WHERE {condition})")

    own_interval = "pivot + first AS low, pivot + last AS high"
    low = "pivot + greatest(first, earliest.first)"
    high = "pivot + least(last, earliest.last)"
    segment = f"earliest.pivot - earliest.pivot % {_SEGMENT_SHINGLES} AS segment"
    return (
        skew_safe_join(windows, earliest_windows, "min_hash")
        .withColumn("shift", expr("earliest.pivot - pivot"))
        .withColumn(
            "is_match", expr("doc_id != earliest.doc_id OR shift != 0 OR any_tied")
        )
        .filter("is_match OR is_crowded")
        .groupBy("doc_id", col("earliest.doc_id").alias("source_id"), "shift")
        .agg(
            collect_structs_where(own_interval, "is_match").alias("own"),
            collect_structs_where(
                f"{low} AS low, {high} AS high", f"is_match AND {low} <= {high}"
            ).alias("both"),
            collect_structs_where(f"{segment}, {own_interval}", "is_crowded").alias(
                "crowded"
            ),
        )
    )


def covered_intervals(intervals: str, min_depth: int) -> Column:
    """Return intervals whose union is exactly the points covered by at least ``min_depth`` ``intervals``.

    With the lower and upper bounds sorted separately, such a point lies between some upper bound
    and the lower bound ``min_depth - 1`` positions later.
    """
    lows = f"slice(sort_array({intervals}.low), {min_depth}, size({intervals}))"
    paired = f"zip_with({lows}, sort_array({intervals}.high), (low, high) -> struct(low, high))"
    return expr(f"filter({paired}, each -> each.low <= each.high)")


def _expand_intervals(intervals: dict) -> np.ndarray:
    """Return every point in the intervals whose bounds are listed under ``low`` and ``high``."""
    lows, highs = (np.array(intervals[bound] or [], int) for bound in ("low", "high"))
    return np.flatnonzero(frames.span_mask(lows, highs + 1, highs.max(initial=-1) + 1))


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Attach the aligned source shingles to each candidate, batching requests to limit source reads."""

    def extract_excerpts(batches: Batches) -> Batches:
        for batch in frames.split_batches_by_text_size(batches):
            shingles = hash_shingles(batch["text"], rule.shingle_words)
            sources = [source.astype(_SHORT_HASH_DTYPE) for source in shingles.each()]
            requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
            parent_rows = batch["requests"].value_parent_indices().to_pylist()
            spans = zip(
                parent_rows, requests["low"].to_pylist(), requests["high"].to_pylist()
            )
            excerpts = [
                sources[row][low : high + rule.width].tobytes()
                for row, low, high in spans
            ]
            yield requests.drop_columns(["low", "high"]).append_column(
                "excerpt", pa.array(excerpts)
            )

    num_salts = ceil(count("*") / _REQUESTS_PER_ROW).alias("salts")
    salt_counts = candidates.groupBy("source_id").agg(num_salts)
    request = (
        "struct(doc_id, source_id, starts, "
        "array_min(starts.low) + shift AS low, array_max(starts.high) + shift AS high)"
    )
    return (
        skew_safe_join(candidates, salt_counts, "source_id")
        # Without the barrier, Spark would reuse the join's partitioning and keep each source in one task.
        .select(projection_barrier("*"))
        .groupBy("source_id", expr("pmod(xxhash64(doc_id, shift), salts)"))
        .agg(expr(f"collect_list({request}) AS requests"))
        .join(texts, expr("source_id = doc_id"))
        .select("text", "requests")
        .mapInArrow(
            extract_excerpts,
            f"doc_id long, source_id long, starts {_INTERVALS_TYPE}, excerpt binary",
        )
    )


def _verify_document(
    shingles: np.ndarray,
    candidates: list[dict],
    fallback_intervals: dict,
    rule: PassageDedupConfig,
):
    """Return a document's verified passages and the fingerprints of fallback passages outside them."""
    passages = []
    unresolved_starts = _expand_intervals(fallback_intervals)
    for candidate in candidates:
        starts = _expand_intervals(candidate)
        source_excerpt = np.frombuffer(candidate["excerpt"], _SHORT_HASH_DTYPE)
        origin = starts[0]
        doc_excerpt = shingles[origin : origin + len(source_excerpt)].astype(
            _SHORT_HASH_DTYPE
        )
        for first, end in find_similar_runs(
            doc_excerpt, source_excerpt, starts - origin, rule.width, rule.percent
        ):
            first, end = origin + first, origin + end
            passages.append(
                (first, end + rule.shingle_words - 1, candidate["source_id"])
            )
            unresolved_starts = unresolved_starts[
                (unresolved_starts < first) | (unresolved_starts > end - rule.width)
            ]
    if not len(unresolved_starts):
        return passages, [], [], []
    fingerprints = rolling_hashes(shingles, rule.width)[unresolved_starts].view(
        np.int64
    )
    # Collapse consecutive starts with the same fingerprint (e.g. one repeated word) into an interval.
    heads = frames.run_starts(
        fingerprints + unresolved_starts - np.arange(len(unresolved_starts))
    )
    tails = np.append(heads, len(unresolved_starts))[1:] - 1
    return (
        passages,
        unresolved_starts[heads].tolist(),
        unresolved_starts[tails].tolist(),
        fingerprints[heads],
    )


def _verify_candidates(
    excerpts: DataFrame,
    fallback_intervals: DataFrame,
    texts: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Run ``_verify_document`` on each document that has candidates or fallback intervals."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in frames.split_batches_by_text_size(batches):
            shingles = hash_shingles(batch["text"], rule.shingle_words).each()
            inputs = zip(
                shingles, batch["candidates"].to_pylist(), batch["doubtful"].to_pylist()
            )
            results = [
                _verify_document(hashes, matches or [], fallback, rule)
                for hashes, matches, fallback in inputs
            ]
            yield pa.record_batch(
                [batch["doc_id"], *map(list, zip(*results))],
                schema=_VERIFICATION_SCHEMA,
            )

    # Arrays of numbers convert to Python many times faster than arrays of interval structs.
    candidates = excerpts.groupBy("doc_id").agg(
        expr(
            "collect_list(struct(source_id, starts.low, starts.high, excerpt)) AS candidates"
        )
    )
    return (
        candidates.join(fallback_intervals, "doc_id", "full")
        .join(texts, "doc_id")
        .withColumn(
            "doubtful", expr("struct(doubtful.low AS low, doubtful.high AS high)")
        )
        .mapInArrow(
            verify_batches,
            "doc_id long, passages array<struct<first_word: int, end_word: int, source_id: long>>, "
            "lows array<int>, highs array<int>, fingerprints array<long>",
        )
    )


def _find_exact_repeats(
    verification_results: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the fallback passages that occur verbatim in an earlier document, merged into runs."""
    fingerprints = verification_results.selectExpr(
        "doc_id", "inline(arrays_zip(lows, highs, fingerprints))"
    )
    fingerprints = fingerprints.toDF("doc_id", "low", "high", "fingerprint")
    earliest_docs = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("source_id")
    )
    window_spec = Window.partitionBy("doc_id", "source_id").orderBy("low")
    return (
        skew_safe_join(fingerprints, earliest_docs, "fingerprint")
        .filter("source_id < doc_id")
        .withColumn(
            "run", col("high") - F.sum(expr("high - low + 1")).over(window_spec)
        )
        .groupBy("doc_id", "source_id", "run")
        .agg(
            F.min("low").alias("first_word"),
            (F.max("high") + rule.min_words).alias("end_word"),
        )
        .drop("run")
    )


def _find_ambiguous_windows(
    matches: DataFrame, known_repeats: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return each document's merged ``windows`` that have candidates besides their earliest match.

    Windows with the same min-hash belong to the same group (``crowd``), identified by a segment of
    their source. Aligning them to that source also aligns them to each other, so a document's
    windows with the same group and shift are merged. The merged window has an excerpt from
    ``origin`` to ``end`` and a ``pivot`` aligned with the start of the segment.

    ``cuts`` lists the shingle ranges of ``known_repeats``, and ``suspect`` the starts of other
    passages for which enough hashes occur in earlier documents.
    """
    cut_range = (
        f"struct(first_word AS origin, end_word - {rule.shingle_words - 1} AS end)"
    )
    cuts = known_repeats.groupBy("doc_id").agg(
        expr(f"collect_set({cut_range}) AS cuts")
    )
    is_cut = f"exists(cuts, cut -> cut.origin <= at.low AND at.high + {rule.width} <= cut.end)"
    candidate_starts = (
        matches.filter("source_id != doc_id")
        .groupBy("doc_id")
        .agg(expr("flatten(collect_list(own)) AS own"))
        .select("doc_id", covered_intervals("own", rule.agreeing).alias("suspect"))
        .join(cuts, "doc_id", "left")
        .withColumn("suspect", expr(f"filter(suspect, at -> {is_cut} IS NOT TRUE)"))
    )
    window_struct = f"""struct(
        xxhash64(source_id, segment) AS crowd, segment - shift AS pivot, low, high,
        doc_id != source_id AS later, greatest(low - {rule.margin}, 0) AS origin,
        high + {rule.width + rule.margin} AS end)"""
    return (
        matches.selectExpr("doc_id", "source_id", "shift", "inline(crowded)")
        .groupBy("doc_id", "source_id", "shift", "segment")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("doc_id")
        .agg(expr(f"collect_list({window_struct}) AS windows"))
        .join(candidate_starts, "doc_id", "left")
    )


def _filter_unresolved_batch(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> pa.RecordBatch:
    doc_offsets, is_removable = mark_removable_positions(
        batch, rule.width, rule.percent
    )
    rows, candidate_starts = frames.flatten_struct_lists(batch["suspect"])
    bounds = candidate_starts["low"], candidate_starts["high"] + 1
    lows, ends = (
        np.minimum(doc_offsets[rows] + bound, doc_offsets[rows + 1]) for bound in bounds
    )
    start_sums, removable_sums = map(
        frames.offsets_of, (frames.span_mask(lows, ends, doc_offsets[-1]), is_removable)
    )

    rows, window = frames.flatten_struct_lists(batch["windows"])
    low = doc_offsets[rows] + window["low"]
    high = doc_offsets[rows] + window["high"]
    is_unresolved = (start_sums[high + 1] > start_sums[low]) & (
        removable_sums[high + rule.width] > removable_sums[low]
    )
    windows = pa.record_batch({"doc_id": batch["doc_id"].take(rows), **window})
    return windows.select(_WINDOW_KEYS).filter(is_unresolved & window["later"])


def _find_unresolved_windows(
    ambiguous: DataFrame, documents: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the windows that could still contain undetected duplicate text.

    ``ambiguous`` is the materialized output of ``_find_ambiguous_windows``. A window is unresolved
    if it has a ``suspect`` start and a shingle outside ``cuts`` that earlier documents could cover.
    This prunes, in linear time, the documents that share only a common line.
    """

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in frames.split_batch(batch, batch["extent"].to_numpy()):
                yield _filter_unresolved_batch(chunk, rule)

    return (
        ambiguous.filter("size(suspect) > 0")
        .join(
            find_seen_shingles(ambiguous, documents, rule.shingle_words),
            "doc_id",
            "left",
        )
        .withColumn("extent", array_max("windows.end"))
        .mapInArrow(filter_batches, "crowd long, doc_id long, pivot int")
    )


def _build_tiles(
    ambiguous: DataFrame,
    documents: DataFrame,
    rule: PassageDedupConfig,
    hold: Materializer,
) -> DataFrame:
    """Add ``excerpt`` and ``tile`` to the unresolved windows and the earlier windows in their groups.

    Small groups share a tile. In a large group, the unresolved windows and the full set of windows
    are each hash-partitioned into blocks, and every pair of blocks forms a tile. This keeps task
    size independent of group size.
    """

    def extract_excerpts(batches: Batches) -> Batches:
        for batch in frames.split_batches_by_text_size(batches):
            shingles = hash_shingles(batch["text"], rule.shingle_words)
            doc_shingles = [
                hashes.astype(_SHORT_HASH_DTYPE) for hashes in shingles.each()
            ]
            rows = pa.RecordBatch.from_struct_array(batch["windows"].flatten())
            parent_rows = batch["windows"].value_parent_indices().to_pylist()
            spans = zip(
                parent_rows, rows["origin"].to_pylist(), rows["end"].to_pylist()
            )
            excerpts = [
                doc_shingles[row][origin:end].tobytes() for row, origin, end in spans
            ]
            yield rows.append_column("excerpt", pa.array(excerpts))

    unresolved = hold(_find_unresolved_windows(ambiguous, documents, rule))
    num_unresolved = unresolved.count()
    max_doc_ids = unresolved.groupBy("crowd").agg(F.max("doc_id").alias("last_id"))
    overlapping_cuts = (
        "if(open, filter(cuts, cut -> cut.origin < end AND cut.end > origin), NULL)"
    )
    windows = hold(
        ambiguous.selectExpr("doc_id", "inline(windows)")
        .join(broadcast_if_small(max_doc_ids, num_unresolved), "crowd")
        .filter("doc_id <= last_id")
        .join(
            broadcast_if_small(
                unresolved.withColumn("open", lit(True)), num_unresolved
            ),
            _WINDOW_KEYS,
            "left",
        )
        .join(ambiguous.select("doc_id", "cuts"), "doc_id")
        .withColumn("cuts", expr(overlapping_cuts))
        .drop("later", "last_id")
    )

    total_shingles = windows.selectExpr("coalesce(sum(end - origin), 0)").first()[0]
    num_buckets = max(
        windows.sparkSession.sparkContext.defaultParallelism,
        total_shingles // _BLOCK_SHINGLES,
    )
    unresolved_cost = f"if(open, {_UNRESOLVED_WEIGHT}L * (end - origin), 0)"
    block_counts = windows.groupBy("crowd").agg(
        expr(f"ceil(sum(end - origin) / {_BLOCK_SHINGLES}) AS blocks"),
        expr(f"ceil(sum({unresolved_cost}) / {_BLOCK_SHINGLES}) AS open_blocks"),
    )
    windows_with_counts = skew_safe_join(windows, block_counts, "crowd")
    block, unresolved_block = (
        f"pmod(xxhash64(doc_id, pivot), {n})" for n in ("blocks", "open_blocks")
    )
    candidate_pairs = (
        f"transform(sequence(0, open_blocks - 1), other -> array(other, {block}))"
    )
    unresolved_pairs = (
        f"transform(sequence(0, blocks - 1), other -> array({unresolved_block}, other))"
    )
    block_pairs = (
        f"array_union({candidate_pairs}, if(open, {unresolved_pairs}, array()))"
    )
    bucket = (
        f"if(blocks * open_blocks = 1, pmod(xxhash64(crowd), {num_buckets}), crowd)"
    )
    return (
        windows_with_counts.groupBy("doc_id")
        .agg(collect_list(struct(*windows_with_counts.columns)).alias("windows"))
        .join(frames.lookup_texts(documents, windows), "doc_id")
        .select("text", "windows")
        .mapInArrow(
            extract_excerpts,
            f"{windows_with_counts.schema.toNullable().toDDL()}, excerpt binary",
        )
        .selectExpr("*", f"explode({block_pairs}) AS pair")
        .withColumn("tile", expr(f"xxhash64({bucket}, pair)"))
        .withColumn("open", expr(f"(open AND pair[0] = {unresolved_block}) IS TRUE"))
        .drop("end", "blocks", "open_blocks", "pair")
    )


class _TileIndex:
    """Inverted index from shingles to the windows of a tile, scoped to each group (``crowd``).

    A *position* is a shingle offset into the concatenation of all excerpts. Candidates are pruned
    only when a bound proves that they would fail verification.
    """

    def __init__(self, windows: pa.Table, rule: PassageDedupConfig):
        windows = windows.sort_by(
            [(name, "ascending") for name in ("crowd", "doc_id", "pivot")]
        )
        self.windows, self.rule = windows, rule
        group_ids, self.ids, pivots, origins = (
            windows[name].to_numpy() for name in ("crowd", "doc_id", "pivot", "origin")
        )
        excerpts = windows["excerpt"].to_pylist()
        self.shingles = np.frombuffer(b"".join(excerpts), _SHORT_HASH_DTYPE)
        self.offsets = frames.offsets_of(
            [len(excerpt) // self.shingles.itemsize for excerpt in excerpts]
        )
        # Per window: the position at which its document would start, and the position of its pivot.
        self.zeros = self.offsets[:-1] - origins
        self.pivots = self.zeros + pivots

        # Deduplicate identical windows: only the earliest is used as a candidate.
        first_seen = {}
        dedup_keys = enumerate(
            zip(group_ids.tolist(), (pivots - origins).tolist(), excerpts)
        )
        self.stands = np.array(
            [first_seen.setdefault(key, row) == row for row, key in dedup_keys]
        )

        groups = np.unique(group_ids, return_inverse=True)[1].astype(np.int32)
        window_rows = np.repeat(
            np.arange(len(windows), dtype=np.int32), np.diff(self.offsets)
        )
        keys = np.sort(
            self.shingles.astype(np.int64) << 31 | np.arange(len(window_rows))
        )
        order = keys & (1 << 31) - 1
        self.holders = window_rows[order]
        is_list_start = np.diff(keys >> 31, prepend=-1) != 0
        is_list_start |= np.diff(groups[self.holders], prepend=-1) != 0
        ids = self.ids[self.holders]
        ranks = np.arange(len(order), dtype=np.int32)
        # Per position: the start of its shingle's posting list, and the entry count from earlier documents.
        self.heads, self.earlier = np.empty((2, len(order)), np.int32)
        self.heads[order] = np.maximum.accumulate(ranks * is_list_start)
        self.earlier[order] = np.maximum.accumulate(
            ranks * (is_list_start | (ids != np.roll(ids, 1)))
        )
        self.earlier -= self.heads
        is_first = np.empty(len(order), bool)
        is_first[order] = is_list_start | (self.holders != np.roll(self.holders, 1))

        # Per start: a lower bound on distinct shingles, and whether all candidates combined could match it.
        in_bounds = (
            np.arange(len(window_rows)) + rule.width <= self.offsets[1:][window_rows]
        )
        self.distinct = np.where(in_bounds, self._per_passage(is_first), rule.width)
        min_distinct = np.minimum.reduceat(
            self.distinct, self.offsets[frames.run_starts(groups)]
        )
        seen_counts = self._per_passage(self.earlier > 0)
        union = np.maximum(seen_counts, min_distinct[groups][window_rows])
        union += self._per_passage(is_first & (self.earlier == 0))
        self.possible = in_bounds & (100 * seen_counts >= rule.percent * union)

    def _per_passage(self, flags: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(np.pad(flags, (1, self.rule.width - 1)), dtype=np.int32)
        return prefix_sums[self.rule.width :] - prefix_sums[: -self.rule.width]

    def _possible_runs(self, row: int) -> Iterator[tuple[int, int]]:
        """Yield the half-open position ranges outside of which a window has no similar run."""
        width, begin = self.rule.width, self.offsets[row]
        starts = begin + np.flatnonzero(self.possible[begin : self.offsets[row + 1]])
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1):
            seen = run[0] + np.flatnonzero(self.earlier[run[0] : run[-1] + width])
            if len(seen) and seen[-1] + 1 - seen[0] >= width:
                yield seen[0], seen[-1] + 1

    def _anchors(self, first: int, end: int, gap: np.ndarray) -> np.ndarray:
        """Return anchor positions, rarest first, such that any run overlapping ``gap`` shares one.

        Both endpoints of such a run are shared shingles. They span at least a full passage and
        cannot both lie on the same side of the gap.
        """
        padding = self.rule.width + self.rule.margin
        first = max(first, gap[0] - padding)
        end = min(end, gap[-1] + 1 + padding)
        positions = np.arange(first, end)
        skip_length = self.rule.width - 1
        prefix_sums = frames.offsets_of(self.earlier[first:end])
        densest_start = (
            prefix_sums[skip_length:] - prefix_sums[: len(prefix_sums) - skip_length]
        ).argmax()
        outside_densest = np.append(
            positions[:densest_start], positions[densest_start + skip_length :]
        )
        anchor_sets = (
            positions[: gap[-1] + 1 - first],
            positions[gap[0] - first :],
            outside_densest,
        )
        anchors = min(
            anchor_sets, key=lambda anchor_set: self.earlier[anchor_set].sum()
        )
        anchors = anchors[self.earlier[anchors] > 0]
        return anchors[np.argsort(self.earlier[anchors], kind="stable")]

    def _promising(
        self, row: int, candidates: np.ndarray, gap: np.ndarray
    ) -> np.ndarray:
        """Keep the ``candidates`` that share enough of the window's shingles in a passage overlapping ``gap``."""
        width = self.rule.width
        positions = np.arange(
            max(gap[0] + 1 - width, self.offsets[row]),
            min(gap[-1] + width, self.offsets[row + 1]),
        )
        aligned = positions + (self.pivots[candidates] - self.pivots[row])[:, None]
        hits = is_in(self.shingles.take(aligned, mode="clip"), self.shingles[positions])
        prefix_sums = np.cumsum(hits, axis=1)
        num_starts = len(positions) + 1 - width
        shared = prefix_sums[:, width - 1 :] - (prefix_sums - hits)[:, :num_starts]
        sizes = self.distinct[positions[:num_starts]] + self.distinct.take(
            aligned[:, :num_starts], mode="clip"
        )
        return candidates[
            (100 * shared >= self.rule.percent * (sizes - shared)).any(axis=1)
        ]

    def _gaining(self, row: int, candidates: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Keep the ``candidates`` whose similar passages form a long enough run overlapping ``gap``."""
        if len(candidates) < 2:
            return candidates
        width = self.rule.width
        padding = self.rule.width + self.rule.margin
        begin = max(gap[0] - padding, self.offsets[row])
        query = np.arange(begin, min(gap[-1] + 1 + padding, self.offsets[row + 1]))
        aligned = query + (self.pivots[candidates] - self.pivots[row])[:, None]
        query = self.shingles[query]
        excerpts = self.shingles.take(aligned, mode="clip")
        candidate_indices, starts = np.nonzero(
            similar_passage_mask(query, excerpts, width, self.rule.percent)
        )

        # Concatenate the candidates, with one position of padding between them.
        key_prefixes = np.arange(len(candidates))[:, None] << 32
        stride = len(query) + 1
        shared = np.zeros((len(candidates), stride), bool)
        shared[:, :-1] = is_in(key_prefixes | query, (key_prefixes | excerpts).ravel())
        run_starts, run_ends = trim_runs(
            candidate_indices * stride + starts, shared.ravel(), width
        )
        overlaps_gap = (begin + run_starts % stride <= gap[-1]) & (
            begin + run_ends % stride > gap[0]
        )
        return candidates[run_starts[overlaps_gap] // stride]

    def _partners(
        self, row: int, anchors: np.ndarray, gap: np.ndarray
    ) -> Iterator[int]:
        """Yield each viable earlier window containing an anchor once, starting with the rarest anchor."""
        unvisited = self.stands.copy()
        for anchor_batch in filter(len, (anchors[:1], anchors[1:])):
            candidates = self.holders[
                frames.concat_ranges(
                    self.heads[anchor_batch], self.earlier[anchor_batch]
                )
            ]
            candidates = np.flatnonzero(np.bincount(candidates[unvisited[candidates]]))
            unvisited[candidates] = False
            # Merged windows in the same group do not necessarily overlap.
            shifts = self.pivots[candidates] - self.pivots[row]
            begins = self.offsets[candidates] - shifts
            ends = self.offsets[candidates + 1] - shifts
            candidates = candidates[(begins <= gap[-1]) & (ends > gap[0])]
            for offset in range(0, len(candidates), _CANDIDATES_PER_STEP):
                prefiltered = self._promising(
                    row, candidates[offset : offset + _CANDIDATES_PER_STEP], gap
                )
                yield from self._gaining(row, prefiltered, gap)

    def _runs(self, row: int, candidate: int) -> list[tuple[int, int]]:
        """Run ``find_similar_runs`` on two excerpts aligned at their pivots and return position ranges."""
        width = self.rule.width
        shift = self.pivots[candidate] - self.pivots[row]
        low = max(self.offsets[row], self.offsets[candidate] - shift)
        high = min(self.offsets[row + 1], self.offsets[candidate + 1] - shift)
        query = self.shingles[low:high]
        excerpt = self.shingles[low + shift : high + shift]
        starts = np.flatnonzero(self.possible[low : max(high + 1 - width, low)])
        runs = find_similar_runs(query, excerpt, starts, width, self.rule.percent)
        return [(low + first, low + end) for first, end in runs]

    def _settled(
        self, row: int, low: int, high: int, cuts: list
    ) -> Iterator[tuple[int, ...]]:
        """Yield duplicates for positions ``low`` to ``high`` until all are covered or no candidates remain."""
        doc_offset = self.zeros[row]
        extra_words = self.rule.shingle_words - 1
        for first, end in self._possible_runs(row):
            uncovered = np.arange(max(first, low), min(end, high))
            for cut in cuts:
                uncovered = uncovered[
                    (uncovered < doc_offset + cut["origin"])
                    | (uncovered >= doc_offset + cut["end"])
                ]
            while len(uncovered):
                gap = uncovered[uncovered - uncovered[0] == np.arange(len(uncovered))]
                for candidate in self._partners(
                    row, self._anchors(first, end, gap), gap
                ):
                    num_uncovered = len(uncovered)
                    for begin, stop in self._runs(row, candidate):
                        if (in_run := (uncovered >= begin) & (uncovered < stop)).any():
                            uncovered = uncovered[~in_run]
                            yield self.ids[
                                row
                            ], begin - doc_offset, stop - doc_offset + extra_words, self.ids[
                                candidate
                            ]
                    # Restart the search, since the rest of the gap has fewer candidates.
                    if len(uncovered) < num_uncovered:
                        break
                else:
                    uncovered = uncovered[len(gap) :]

    def passages(self) -> pa.Table:
        """Return the passages in unresolved windows that duplicate an earlier document in the tile."""
        lows, highs = (
            self.zeros + self.windows[bound].to_numpy() for bound in ("low", "high")
        )
        prefix_sums = frames.offsets_of(self.possible)
        rows = np.flatnonzero(
            self.windows["open"].to_numpy()
            & (prefix_sums[highs + 1] > prefix_sums[lows])
        )
        repeats = {
            passage
            for row, cuts in zip(rows, self.windows["cuts"].take(rows).to_pylist())
            for passage in self._settled(
                row, lows[row], highs[row] + self.rule.width, cuts or []
            )
        }
        columns = np.array([*repeats], np.int64).reshape(-1, 4).T
        return pa.table(
            list(columns),
            schema=pa.schema([_VERIFICATION_SCHEMA.field("doc_id"), *_PASSAGE_TYPE]),
        )


def _hidden_repeats(tiles: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return the passages in unresolved windows that match any earlier window in their group."""
    schema = "doc_id long, first_word int, end_word int, source_id long"
    repeats = tiles.groupBy("tile").applyInArrow(
        lambda tile: _TileIndex(tile, rule).passages(), schema
    )
    return repeats.distinct()


def _find_first_pass_repeats(
    matches: DataFrame,
    documents: DataFrame,
    rule: PassageDedupConfig,
    hold: Materializer,
) -> DataFrame:
    """Return the passages verified against their earliest windows, plus all exact duplicates."""
    candidates = hold(
        matches.filter(f"source_id != doc_id AND size(both) >= {rule.agreeing}")
        .select(
            "doc_id",
            "source_id",
            "shift",
            covered_intervals("both", rule.agreeing).alias("starts"),
        )
        .filter("size(starts) > 0")
    )
    # A passage with fewer earlier windows than this is itself the source of its later copies.
    fallback_threshold = rule.hashes - rule.agreeing + 1
    fallback_intervals = hold(
        matches.groupBy("doc_id")
        .agg(expr("flatten(collect_list(own)) AS own"))
        .select(
            "doc_id", covered_intervals("own", fallback_threshold).alias("doubtful")
        )
        .filter("size(doubtful) > 0")
    )
    candidate_ids = candidates.selectExpr("explode(array(doc_id, source_id)) AS doc_id")
    # Both joins against these texts reuse the same shuffle.
    texts = frames.lookup_texts(
        documents, candidate_ids.union(fallback_intervals.select("doc_id"))
    )
    results = hold(
        _verify_candidates(
            _with_excerpts(candidates, texts, rule), fallback_intervals, texts, rule
        )
    )
    verified = results.selectExpr("doc_id", "inline(passages)")
    return verified.unionByName(_find_exact_repeats(results, rule))


def repeated_passages(
    documents: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Find passages that are exact or near duplicates of text in a document with a smaller id.

    Returns ``doc_id``, ``first_word`` (zero-based), ``end_word`` (exclusive) and the ``source_id`` of
    the earlier document. Passages may overlap. Duplicates within one document are not reported.

    Null, empty and short texts produce no passages, and long texts are searched in full. Rows are
    deduplicated by id, keeping the greatest text, and rows with a null id are skipped. The
    ``percent`` threshold is inclusive. Empty input gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    documents = frames.deduplicate_by_id(
        frames.select_id_and_text(documents).filter("doc_id IS NOT NULL")
    )
    with temporary_pins(spark) as hold:
        with temporary_pins(spark) as hold_first_pass:
            hash_params = rule.shingle_words, rule.width, rule.hashes, rule.seed
            with spilled(
                spark, find_colliding_windows(documents, *hash_params)
            ) as windows:
                matches = hold_first_pass(_match_windows(windows))
            first_pass_repeats = hold(
                _find_first_pass_repeats(matches, documents, rule, hold_first_pass)
            )
            ambiguous = hold(_find_ambiguous_windows(matches, first_pass_repeats, rule))
        second_pass_repeats = _hidden_repeats(
            _build_tiles(ambiguous, documents, rule, hold), rule
        )
        return pin(first_pass_repeats.unionByName(second_pass_repeats))


def remove_word_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """Remove the word spans, returning the remaining pieces joined by newlines and the removed word count."""
    data = text.encode()
    starts, ends = find_word_boundaries(data)
    keep_mask = np.ones(len(starts), bool)
    for first, end in spans:
        keep_mask[first:end] = False
    edges = np.flatnonzero(np.diff(keep_mask, prepend=False, append=False))
    pieces = (
        data[starts[first] : ends[end - 1]]
        for first, end in zip(edges[::2], edges[1::2])
    )
    return b"\n".join(pieces).decode(), int(np.count_nonzero(~keep_mask))


def remove_repeated_passages(
    documents: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove the ``repeated_passages`` from ``documents`` and add a ``removed_words`` count.

    Each passage is kept in the document with the smallest id. ``n_chars``, if present, is updated
    to match the new text. Documents with no duplicates, a null text or a null id are returned
    unchanged. Rows are deduplicated by id, and an existing ``removed_words`` column is replaced.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            remove_word_spans(text, doc_spans) if doc_spans else None
            for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "words": pa.int64()}))

    passages = repeated_passages(documents, rule)
    spans_by_doc = passages.groupBy("doc_id").agg(
        expr("collect_list(array(first_word, end_word)) spans")
    )
    documents = frames.deduplicate_by_id(documents.drop("removed_words"))
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    if "n_chars" in documents.columns:
        n_chars = length("cut.text").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(n_chars, "row.n_chars"))
    return (
        documents.select("doc_id", struct("*").alias("row"))
        .join(broadcast_if_small(spans_by_doc, passages.count()), "doc_id", "left")
        .withColumn("text", when(isnotnull("spans"), col("row.text")))
        .withColumn(
            "cut",
            frames.apply_text_udf(remove_spans, "text string, words long", "spans"),
        )
        .select(projection_barrier("row", "cut"))
        .select(row.alias("row"), zeroifnull("cut.words").alias("removed_words"))
        .select("row.*", "removed_words")
    )
