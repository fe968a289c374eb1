"""Tests for the Merkle manifest against a pure-Python reference tree."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from candlelake.llm.merkle import (
    DOCUMENT_FIELDS,
    audit_copy,
    build_manifest,
    find_row_count_mismatches,
    verify_documents,
)
from tests.llm.samples import make_documents_df, with_conflicting_columns
from tests.support.bars import get_physical_plan, collect_tuples


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: dict) -> str:
    values = (row[name] for name in DOCUMENT_FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each node's proof as (left, right) sibling hashes per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            pos = leaf_index // span
            start = pos - pos % arity
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            digest(*nodes[pos : pos + arity]) for pos in range(0, len(nodes), arity)
        ]
        span *= arity
    return nodes[0], proofs


def build_reference_manifest(rows: list[dict], arity: int = 2) -> list[tuple]:
    def sort_key(row: dict) -> tuple:
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            lang or "",
            doc_id is not None,
            doc_id or 0,
            compute_leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    trees = [
        build_reference_tree([compute_leaf_hash(row) for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (
            row["doc_id"],
            row["lang"],
            compute_leaf_hash(row),
            subroot,
            root,
            proof + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def assert_matches_reference(df, arity):
    expected = build_reference_manifest([row.asDict() for row in df.collect()], arity)
    manifest = build_manifest(df, arity).collect()
    actual = [(*row[:-1], [*map(tuple, row.proof)]) for row in manifest]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("arity", [2, 5])
def test_manifest_matches_reference_at_block_size_boundaries(spark, arity):
    sizes = {None: 3, "": 1, "é": 2, "a": 64, "Z": 65, "￿": 129, "\U0001f600": 4097}
    sizes |= {f"rare{i}": 1 for i in range(70)}
    rows = [
        (7 * n - 50, f"{n}ü", lang, "s")
        for lang, size in sizes.items()
        for n in range(size)
    ]
    assert_matches_reference(make_documents_df(spark, rows).repartition(5), arity)


def test_manifest_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, None),
        (1, "-"),
        (2, "x"),
        (2, "x"),
        (3, "long " * 300_000),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    assert_matches_reference(
        df.withColumns(dict.fromkeys(["leaf", "root", "tree"], lit(0))), 2
    )


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    (row,) = build_manifest(make_documents_df(spark, [(1, "x")])).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert build_manifest(make_documents_df(spark, [])).isEmpty()


def test_modified_missing_and_conflicting_documents_fail_verification(spark):
    rows = [(n, f"text {n}", "ab"[n % 2]) for n in range(9)] + [(None, "no id")]
    # Simulate tampering: delete doc 0, modify doc 1 and add a conflicting row for doc 2.
    tampered_df = make_documents_df(
        spark, [(1, "text 1!", "b"), (2, "other", "a"), *rows[2:]]
    )
    audit_df = audit_copy(make_documents_df(spark, rows), tampered_df)
    failed_df = audit_df.filter("NOT verified").selectExpr(
        "doc_id", "folded_root IS NULL"
    )
    assert collect_tuples(failed_df) == [(0, True), (1, False), (2, False)]
    assert collect_tuples(
        verify_documents(build_manifest(make_documents_df(spark, rows)), tampered_df)
    ) == collect_tuples(audit_df)
    assert audit_df.count() == len(rows) and "Python" not in get_physical_plan(audit_df)


def test_row_counts_detect_inserts_and_dropped_duplicates_that_proofs_miss(spark):
    manifest_df = build_manifest(
        make_documents_df(spark, [(1, "a"), (2, "b"), (2, "b"), (3, None)])
    )
    # Simulate tampering: duplicate doc 1, drop one copy of doc 2 and insert two new documents.
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "new"), (None, "no id")]
    tampered_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "sign", lit(0)
    )
    assert verify_documents(manifest_df, tampered_df).filter("NOT verified").isEmpty()
    assert collect_tuples(find_row_count_mismatches(manifest_df, tampered_df)) == [
        (None, 1),
        (1, 1),
        (2, -1),
        (4, 1),
    ]
    assert find_row_count_mismatches(
        manifest_df.limit(0), tampered_df.limit(0)
    ).isEmpty()
