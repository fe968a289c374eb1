"""Merkle manifests for a corpus: a single root hash and an inclusion proof for every document.

Digests are hex-encoded SHA-256, and a parent is the digest of its concatenated children. Aligned
blocks of nodes form complete subtrees, and a block stores each of its levels as one string. A
parent is therefore the digest of a fixed-width substring, and a node's siblings are the substrings
on either side of it. The block roots become the nodes of the next tier of blocks. Everything is a
SQL expression, and no task needs more than one block at a time, regardless of group size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    floor,
    get,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
)

from candlelake.functions.evaluation import projection_barrier
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.ranking import with_row_number
from candlelake.workspace import pin, spilled

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A block's height is the smallest that fits at least this many nodes.
BLOCK_NODES = 64

_DIGEST_HEX_LENGTH = 64


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null."""
    values = [col(name).cast("string") for name in fields]
    prefixes = [
        coalesce(concat(octet_length(value), lit(":")), lit("-")) for value in values
    ]
    return sha2(
        concat_ws("", *(part for pair in zip(prefixes, values) for part in pair)), 256
    )


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and the sibling digests in its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _group_into_blocks(nodes: DataFrame, arity: int, height: int) -> DataFrame:
    """Group ``nodes`` (``tree``, ``position``, ``size``, ``node``, ``row``) into subtree blocks.

    Each block is a node of the next tier, and also carries its children's ``rows`` and the
    ``levels`` below its root. A tree's last tier has fewer than ``height`` levels, and any tiers
    after that have none.
    """
    block_size = arity**height
    children_width = arity * _DIGEST_HEX_LENGTH
    members = sort_array(collect_list(struct("position", "node", "row"))).alias(
        "members"
    )
    blocks = nodes.groupBy(
        "tree", "size", expr(f"position div {block_size} AS block")
    ).agg(members)
    blocks = blocks.withColumn("level_0", array_join("members.node", ""))
    for level in range(height):
        offsets_sql = f"sequence(1, length(level_{level}), {children_width})"
        parents_sql = f"transform({offsets_sql}, at -> sha2(substr(level_{level}, at, {children_width}), 256))"
        blocks = blocks.withColumn(
            f"level_{level + 1}", array_join(expr(parents_sql), "")
        )
    levels = array(*(f"level_{level}" for level in range(height + 1)))
    num_levels = sum(
        (col("size") > arity**level).cast("int") for level in range(height)
    )
    return blocks.select(
        "tree",
        col("block").alias("position"),
        expr(f"(size + {block_size - 1}) div {block_size} AS size"),
        get(levels, num_levels).alias("node"),
        F.slice(levels, 1, num_levels).alias("levels"),
        col("members.row").alias("rows"),
    )


def _expand_blocks(blocks: DataFrame, arity: int, height: int) -> DataFrame:
    """Explode ``blocks`` into nodes, prepending each node's proof steps to its block's ``proof``."""
    subtree_sizes = lit([arity**level for level in range(height)])

    def build_proof_step(level: Column, level_index: Column) -> Column:
        index = floor(col("child") / subtree_sizes[level_index]).cast("int")
        num_left = index % arity
        left = substr(
            level,
            (index - num_left) * _DIGEST_HEX_LENGTH + 1,
            num_left * _DIGEST_HEX_LENGTH,
        )
        right = substr(
            level,
            (index + 1) * _DIGEST_HEX_LENGTH + 1,
            (arity - 1 - num_left) * _DIGEST_HEX_LENGTH,
        )
        return struct(left.alias("left"), right.alias("right"))

    return blocks.selectExpr("*", "posexplode(rows) AS (child, row)").select(
        "tree",
        expr(f"position * {arity**height} + child AS position"),
        "row",
        "subroot",
        "root",
        concat(transform("levels", build_proof_step), "proof").alias("proof"),
    )


def _build_proofs(
    nodes: DataFrame, arity: int, resolve_roots: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build each ``tree`` from its ``node`` values in ``rank`` order, with a proof per ``row``.

    ``resolve_roots`` takes each tree's top ``node`` and returns its ``subroot``, ``root`` and
    ``proof``.
    """
    height = next(
        height for height in range(1, BLOCK_NODES) if arity**height >= BLOCK_NODES
    )
    nodes = with_row_number(nodes, ["tree"], ["rank", "node"]).selectExpr(
        "tree", "position - 1 AS position", "group_size AS size", "node", "row"
    )
    tiers = [pin(_group_into_blocks(nodes, arity, height))]
    max_blocks = tiers[0].agg(F.max("size")).first()[0] or 0
    while max_blocks > arity ** (height * (len(tiers) - 1)):
        tiers.append(
            pin(
                _group_into_blocks(
                    tiers[-1].withColumn("row", lit(True)), arity, height
                )
            )
        )

    proofs_df = resolve_roots(tiers[-1].select("tree", "node")).withColumn(
        "position", lit(0)
    )
    for tier in reversed(tiers):
        proofs_df = _expand_blocks(
            tier.join(proofs_df.drop("row"), ["tree", "position"]), arity, height
        )
    return proofs_df


def with_proofs(
    leaves: DataFrame, group_col: str, order_col: str, arity: int = 2
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns to rows with a ``leaf`` digest.

    Each ``group_col`` value gets its own tree, with leaves sorted by ``order_col`` and then by
    digest. Every ``arity`` consecutive nodes are hashed into a parent, as is any remainder at the
    end of a level, until one node is left. The subroots, sorted by group, are combined into the
    root in the same way. Nulls sort first. A proof lists the ``left`` and ``right`` siblings at
    each level, from the leaf up.
    """
    if arity < 2:
        raise ValueError("A parent needs room for at least two children.")

    def resolve_corpus_root(root_df: DataFrame) -> DataFrame:
        empty_proof = (
            "cast(array() AS array<struct<left: string, right: string>>) AS proof"
        )
        return root_df.selectExpr(
            "tree", "node AS subroot", "node AS root", empty_proof
        )

    def resolve_group_roots(subroots_df: DataFrame) -> DataFrame:
        nodes = subroots_df.selectExpr(
            "0 AS tree", "tree AS rank", "node", "struct(tree, node) AS row"
        )
        proofs_df = _build_proofs(nodes, arity, resolve_corpus_root)
        return proofs_df.selectExpr("row.tree", "row.node AS subroot", "root", "proof")

    leaves = leaves.drop("subroot", "root", "proof")
    # Wrap the group in a struct for a null-safe join key that keeps the same sort order.
    tree = struct(group_col).alias("tree")
    row = struct("*").alias("row")
    # Materialize first; otherwise sampling for range partitioning would hash every text again.
    with spilled(leaves.sparkSession, leaves) as materialized_df:
        nodes = materialized_df.select(
            tree, col(order_col).alias("rank"), col("leaf").alias("node"), row
        )
        return _build_proofs(nodes, arity, resolve_group_roots).select(
            "row.*", "subroot", "root", "proof"
        )


def _compute_leaves(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "lang", leaf_digest().alias("leaf"))


def _with_actual_leaf(leaves: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each ID's digest in ``documents`` as ``found_leaf``, preferring a mismatch if several."""
    join_key = struct("doc_id").alias("key")
    actual_df = (
        _compute_leaves(documents)
        .groupBy(join_key)
        .agg(expr("min(leaf) least"), expr("max(leaf) most"))
    )
    return skew_safe_join(
        leaves.select("*", join_key), actual_df, "key", how="left"
    ).select(*leaves.columns, expr("if(least = leaf, most, least) AS found_leaf"))


def _with_verification(proofs_df: DataFrame) -> DataFrame:
    recomputed_root = projection_barrier(
        root_from_proof("found_leaf", "proof").alias("folded_root")
    )
    recomputed_df = proofs_df.select("*", recomputed_root).drop("found_leaf")
    return recomputed_df.withColumn("verified", expr("folded_root <=> root"))


def build_manifest(documents: DataFrame, arity: int = 2) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row.

    Each language is a subtree ordered by ID; see ``with_proofs``. Any field may be null, and null
    hashes differently from the empty string. Texts of any length are hashed in full. Duplicate rows
    become separate leaves. Empty input gives an empty result, and other columns are ignored.
    """
    return with_proofs(_compute_leaves(documents), "lang", "doc_id", arity)


def verify_documents(manifest: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``folded_root``, the root recomputed from each document, and ``verified`` to a manifest.

    A missing document has a null ``folded_root`` and fails verification. If rows share an ID, all
    of them must match. Proofs cannot detect inserted rows; use ``find_row_count_mismatches``.
    """
    return _with_verification(_with_actual_leaf(manifest, documents))


def find_row_count_mismatches(manifest: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose row count differs from the manifest, with a signed ``surplus``.

    This detects inserted documents and added or removed duplicates, none of which invalidate a
    proof. Null is treated as an ordinary ID. Two empty tables give an empty result, and other
    columns are ignored.
    """
    deltas_df = documents.selectExpr("doc_id", "1 AS sign").union(
        manifest.selectExpr("doc_id", "-1")
    )
    return (
        deltas_df.groupBy("doc_id")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )


def audit_copy(documents: DataFrame, copy_df: DataFrame, arity: int = 2) -> DataFrame:
    """Verify ``copy_df`` as ``verify_documents`` does, building the manifest on the fly.

    The leaves are joined before the proofs are built, so the much larger proofs are never shuffled.
    """
    leaves = _with_actual_leaf(_compute_leaves(documents), copy_df)
    return _with_verification(with_proofs(leaves, "lang", "doc_id", arity))
