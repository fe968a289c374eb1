"""Near-duplicate detection using an LSH forest over MinHash signatures.

Each tree sorts the corpus by a different rotation of the signature (Bawa, Condie and Ganesan, "LSH
Forest", WWW 2005). Documents that share a tree's first few hash values form a *region* (an LSH
bucket). A small region is a single leaf. An oversized region is split where adjacent signatures
have the shortest common prefix, so each document is compared with its longest-prefix matches.
Leaves are verified on full shingle sets and emit spanning edges rather than all pairs.

Splitting can separate similar documents, so a second, exact pass compares the members of oversized
regions that are still in different components. Overlapping regions from different trees are merged
first to avoid repeating that work for each tree.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, row_number, struct

from candlelake.llm import frames
from candlelake.llm.frames import Batches
from candlelake.llm.words import hash_shingles
from candlelake.operators.components import connected_components
from candlelake.operators.joins import broadcast_if_small, skew_safe_join
from candlelake.workspace import pin, temporary_pins

_EDGE_SCHEMA = "doc_id long, other_id long"
_LABEL_DTYPE = np.dtype(">u2")

# A shingle hash with the min (first) and max (last) doc_id and component_id that contain it.
_SHINGLE_OWNERS_DTYPE = np.dtype(
    [("shingle", "<u8"), ("first", "<i8", 2), ("last", "<i8", 2)]
)

# Target shingles per block, and the minimum count assigned to a document when sizing blocks.
_BLOCK_SHINGLES, _LEAST_SHINGLES = 1 << 18, 1 << 9
_SHINGLES_PER_PRODUCT = 4096
_EDGES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters.

    Two documents with similarity ``s`` share no region with probability ``(1 - s**depth)**trees``.
    With the defaults that is 7e-5 at 0.8, 8e-7 at 0.85 and 5e-10 at 0.9. Each document is assigned
    to leaves in only its ``deep_trees`` largest oversized regions, which affects performance only.
    """

    trees: int = 24
    depth: int = 5
    leaf_size: int = 32
    seed: int = 0
    deep_trees: int = 3


def _compute_signatures(
    documents: DataFrame, words: int, forest: LSHForest
) -> DataFrame:
    """Compute each document's shingle count, shingle set ``digest`` and MinHash ``signature``."""

    def sign_batches(batches: Batches) -> Batches:
        for batch in frames.split_batches_by_text_size(batches):
            shingles = hash_shingles(batch["text"], words)
            shingle_sets = shingles.sets()
            signatures = shingles.min_hashes(
                forest.trees * forest.depth, forest.seed
            ).astype(_LABEL_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingle_set).digest()[:16]
                        for shingle_set in shingle_sets
                    ],
                    "signature": [row.tobytes() for row in signatures],
                }
            )

    texts = frames.select_id_and_text(documents).filter("doc_id IS NOT NULL")
    return texts.mapInArrow(
        sign_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _assign_regions(signatures: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each document's ``region`` and its size per tree, excluding singleton regions."""
    prefix_bytes = forest.depth * _LABEL_DTYPE.itemsize
    prefix_expr = f"substr(signature, tree * {prefix_bytes} + 1, {prefix_bytes})"
    per_tree = signatures.selectExpr(
        "*", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    )
    assignments = per_tree.selectExpr(
        "doc_id", "n_shingles", "tree", f"xxhash64(tree, {prefix_expr}) AS region"
    )
    region_stats = assignments.groupBy("region").agg(
        expr("count(*) AS members"),
        expr("min(doc_id) AS first_id"),
        expr("min(n_shingles) AS fewest"),
    )
    return skew_safe_join(assignments, region_stats.filter("members > 1"), "region")


def leaf_starts(prefix_lengths: np.ndarray, leaf_size: int) -> list[int]:
    """Return the start index of each leaf in a sorted run of signatures.

    ``prefix_lengths`` holds each entry's common prefix length with the previous entry; 0 marks a
    region boundary. Within a region, a leaf takes at least half of ``leaf_size`` entries and ends
    at the shortest prefix within the size limit, so tree depth adapts to density.
    """
    starts, start = [], 0
    while start < len(prefix_lengths):
        starts.append(start)
        lookahead = np.append(prefix_lengths[start + 1 : start + 1 + leaf_size], 0)[
            :leaf_size
        ]
        min_offset = leaf_size // 2 if lookahead.all() else 0
        start += 1 + min_offset + int(lookahead[min_offset:].argmin())
    return starts


def _split_oversized_regions(
    oversized: DataFrame, signatures: DataFrame, forest: LSHForest
) -> DataFrame:
    """Sort oversized regions and split them into leaves, identifying each ``leaf`` by its first id."""

    def assign_leaves(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            regions = batch["region"].to_numpy()
            paths = np.frombuffer(
                b"".join(batch["path"].to_pylist()), _LABEL_DTYPE
            ).reshape(len(ids), -1)
            prefix_lengths = np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1)
            prefix_lengths = np.append(
                0, prefix_lengths * (regions[1:] == regions[:-1])
            )
            starts = leaf_starts(prefix_lengths, forest.leaf_size)
            leaves = np.repeat(ids[starts], np.diff([*starts, len(ids)]))
            yield pa.record_batch({"doc_id": ids, "region": regions, "leaf": leaves})

    start_expr = f"tree * {forest.depth * _LABEL_DTYPE.itemsize} + 1"
    path_expr = (
        f"substr(signature || signature, {start_expr}, length(signature)) AS path"
    )
    sort_cols = ["region", "path", "doc_id"]
    largest_first = Window.partitionBy("doc_id").orderBy(desc("members"), "tree")
    return (
        oversized.withColumn("rank", row_number().over(largest_first))
        .filter(col("rank") <= forest.deep_trees)
        .join(signatures, "doc_id")
        .selectExpr("region", path_expr, "doc_id")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(assign_leaves, "doc_id long, region long, leaf long")
    )


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes for every pair of ``sets``."""
    sizes = [len(shingle_set) for shingle_set in sets]
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(np.append(frames.run_starts(shingles[order]), len(order)))
    set_ids = set_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = frames.offsets_of(doc_freqs)

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        counts = doc_freqs[start : start + _SHINGLES_PER_PRODUCT]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[set_ids[offsets[start] :][: len(columns)], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def spanning_edges(group: pa.Table, percent: int, words: int) -> pa.Table:
    """Return edges from each document in a small group to the smallest id in its component."""
    group = group.sort_by("doc_id")
    batches = frames.split_batches_by_text_size(group.to_batches())
    intersections = pairwise_intersection_sizes(
        [s for batch in batches for s in hash_shingles(batch["text"], words).sets()]
    )
    sizes = intersections.diagonal()
    adjacency = 100 * intersections >= percent * (
        sizes[:, None] + sizes - intersections
    )
    roots = np.arange(len(group))
    while (
        (new_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) < roots
    ).any():
        roots = new_roots[new_roots]
    ids = group["doc_id"].to_numpy()
    non_root = ids[roots] != ids
    return pa.table({"doc_id": ids[non_root], "other_id": ids[roots][non_root]})


def _verified(
    members: DataFrame, texts: DataFrame, percent: int, words: int
) -> DataFrame:
    """Group ``members`` by all columns except ``doc_id`` and return each group's spanning edges."""
    groups = members.join(texts, "doc_id").groupBy(members.drop("doc_id").columns)
    return groups.applyInArrow(
        lambda group: spanning_edges(group, percent, words), _EDGE_SCHEMA
    )


def _contract_edges(batches: Batches) -> Batches:
    """Replace a partition's edges with one edge from each document to its smallest reachable id."""
    if not (edge_batches := list(batches)):
        return
    ids, endpoints = np.unique(
        pa.concat_batches(edge_batches).to_tensor().to_numpy().T, return_inverse=True
    )
    parents = np.arange(len(ids))
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(
            parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    yield pa.record_batch({"doc_id": ids, "other_id": ids[parents]})


def _connected_components(links: DataFrame) -> DataFrame:
    """Return the connected components of materialized edges.

    Contracting each partition locally first saves full passes over the data.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    partitioned = links.repartition(
        max(parallelism, links.count() // _EDGES_PER_TASK + 1)
    )
    return connected_components(partitioned.mapInArrow(_contract_edges, _EDGE_SCHEMA))


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Set ``component_id`` to the component of ``node_col``, defaulting to the node's own id."""
    joined = skew_safe_join(
        df, components.toDF(node_col, "found"), node_col, how="left"
    )
    return joined.withColumn("component_id", coalesce("found", node_col)).drop("found")


def _merge_shingle_owners(holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    holders = holders.take(np.argsort(holders["shingle"]))
    starts = frames.run_starts(holders["shingle"])
    merged = holders[starts]
    merged["first"] = np.minimum.reduceat(holders["first"], starts)
    merged["last"] = np.maximum.reduceat(holders["last"], starts)
    return merged, merged["shingle"]


def _count_exclusive_shingles(holders: np.ndarray) -> pa.Table:
    holders, _ = _merge_shingle_owners(holders)
    (min_doc, min_component), (max_doc, max_component) = (
        holders["first"].T,
        holders["last"].T,
    )
    is_exclusive = min_component == max_component
    owner_ids = np.append(
        min_doc[is_exclusive], max_doc[is_exclusive & (max_doc != min_doc)]
    )
    return pa.table(
        list(np.unique(owner_ids, return_counts=True)), ["doc_id", "private"]
    )


def _exclusive_shingle_counts(texts: DataFrame, words: int) -> DataFrame:
    """Return a lower bound on each document's shingles found in no other component of ``texts``."""

    def build_owner_records(batch: pa.RecordBatch) -> np.ndarray:
        shingles = hash_shingles(batch["text"], words)
        records = np.empty(len(shingles.values), _SHINGLE_OWNERS_DTYPE)
        owners = np.column_stack([batch["doc_id"], batch["component_id"]])
        records["shingle"] = shingles.values
        records["first"] = records["last"] = np.repeat(owners, shingles.counts, axis=0)
        return records

    counts = frames.reduce_in_buckets(
        texts,
        _SHINGLE_OWNERS_DTYPE,
        build_owner_records,
        _merge_shingle_owners,
        _count_exclusive_shingles,
        "doc_id long, private long",
    )
    return counts.groupBy("doc_id").agg(F.sum("private").alias("private"))


def _filter_linkable_members(
    oversized: DataFrame, texts: DataFrame, percent: int, words: int
) -> DataFrame:
    """Keep the members of oversized regions that could still match another component.

    Shingles exclusive to one component cannot be in an intersection with another. The resulting
    similarity bound prunes, in linear time, regions whose documents share only boilerplate.
    """
    exclusive_counts = _exclusive_shingle_counts(texts, words)
    doc_stats = (
        texts.drop("text")
        .join(exclusive_counts, "doc_id", "left")
        .fillna(0, ["private"])
    )
    min_union_expr = "greatest(n_shingles, fewest + private)"
    return (
        oversized.join(doc_stats, "doc_id")
        .filter(f"100 * (n_shingles - private) >= {percent} * {min_union_expr}")
        .select("region", "members", "doc_id", "component_id", "n_shingles")
    )


def _find_outlier_regions(members: DataFrame) -> DataFrame:
    """Return the regions with outliers, i.e. members outside the region's ``largest`` component.

    ``settled`` is the number of blocks for that component and ``strays`` the number for outliers.
    """
    blocks_expr = (
        f"sum(greatest(n_shingles, {_LEAST_SHINGLES})) / {_BLOCK_SHINGLES} AS blocks"
    )
    return (
        members.groupBy("region", "component_id")
        .agg(expr(blocks_expr))
        .groupBy("region")
        .agg(
            expr("max(struct(blocks, component_id)).component_id AS largest"),
            expr("ceil(max(blocks)) AS settled"),
            expr("ceil(sum(blocks) - max(blocks)) AS strays"),
        )
        .filter("strays > 0")
    )


def _merge_regions(members: DataFrame) -> DataFrame:
    """Merge each region with outliers into the largest such region containing any of its members."""
    members = skew_safe_join(
        members, _find_outlier_regions(members), "region", how="left_semi"
    )
    largest_region = F.max(struct("members", "region")).over(
        Window.partitionBy("doc_id")
    )
    merge_targets = (
        members.withColumn("fullest", largest_region)
        .groupBy("region")
        .agg(F.max("fullest"))
    )
    return (
        skew_safe_join(members, merge_targets.toDF("region", "whole"), "region")
        .select("whole.region", "doc_id", "component_id", "n_shingles")
        .distinct()
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign documents to block pairs that compare each region's outliers with all its members.

    An outlier lies outside the region's largest component. Blocks of that component need not be
    compared with each other, so a large cluster of near-duplicates with few outliers has linear cost.
    """
    block_expr = "if(component_id = largest, strays + pmod(hash, settled), pmod(hash, strays)) AS block"
    return (
        skew_safe_join(members, _find_outlier_regions(members), "region")
        .selectExpr("*", "xxhash64(doc_id) AS hash", block_expr)
        .selectExpr(
            "*",
            "explode(sequence(0, strays - 1 + if(block < strays, settled, 0))) other",
        )
        .selectExpr(
            "doc_id",
            "region",
            "least(block, other) AS low",
            "greatest(block, other) high",
        )
    )


def near_duplicate_components(
    documents: DataFrame,
    percent: int = 80,
    words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Cluster documents whose ``words``-word shingles have Jaccard similarity >= ``percent`` %.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
    and ``kept``, which flags the document with that id. Documents with identical shingle sets are
    deduplicated before the search, and only texts that share a region are shuffled.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated, and
    the threshold is inclusive. Rows with the same id are treated as one document, using the
    lexicographically greatest text. Rows with a null id are omitted, and empty input gives empty
    output. Other columns are ignored.
    """
    documents = frames.deduplicate_by_id(documents.select("doc_id", "text"))
    with temporary_pins(documents.sparkSession) as pin_temp:
        signatures = pin_temp(_compute_signatures(documents, words, forest))
        unique_signatures = pin_temp(
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        regions = pin_temp(_assign_regions(unique_signatures, forest))
        texts = pin_temp(frames.lookup_texts(documents, regions))

        fits_in_leaf = col("members") <= forest.leaf_size
        oversized = regions.filter(~fits_in_leaf)
        # Small regions from different trees with the same smallest doc_id are verified as one leaf.
        small_regions = regions.filter(fits_in_leaf).selectExpr(
            "doc_id", "0L AS region", "first_id AS leaf"
        )
        leaves = small_regions.distinct().union(
            _split_oversized_regions(oversized, unique_signatures, forest)
        )
        components = _connected_components(
            pin_temp(_verified(leaves, texts, percent, words))
        )

        if not oversized.isEmpty():
            oversized_texts = texts.join(oversized, "doc_id", "left_semi")
            oversized_texts = pin_temp(
                _with_component(oversized_texts, components, "doc_id")
            )
            candidates = pin_temp(
                _filter_linkable_members(oversized, oversized_texts, percent, words)
            )
            tiles = _remaining_tiles(pin_temp(_merge_regions(candidates)))
            remaining_edges = pin_temp(
                _verified(tiles, oversized_texts, percent, words)
            )
            components = _connected_components(components.union(remaining_edges))

        class_ids = unique_signatures.selectExpr("digest", "doc_id AS class_id")
        with_class_id = skew_safe_join(
            signatures.drop("signature"), class_ids, "digest", how="left"
        )
        with_class_id = with_class_id.withColumn(
            "class_id", coalesce("class_id", "doc_id")
        )
        return pin(
            _with_component(with_class_id, components, "class_id").selectExpr(
                "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = 80,
    words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Keep one row, with the smallest id, from each of the ``near_duplicate_components``.

    All columns are preserved. Rows with a null id are kept, and empty input gives empty output.
    """
    components = near_duplicate_components(documents, percent, words, forest)
    duplicate_ids = components.filter("NOT kept").select("doc_id")
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    unique_docs = frames.deduplicate_by_id(documents)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
