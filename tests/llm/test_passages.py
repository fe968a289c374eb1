"""Tests that passage deduplication removes injected duplicates and preserves all other text."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlelake.llm import passages, queries
from candlelake.llm.passages import (
    covered_intervals,
    remove_word_spans,
    remove_repeated_passages,
    repeated_passages,
)
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    generate_words,
    get_shingles,
    with_conflicting_columns,
    split_words,
)
from tests.support.bars import make_df, collect_tuples

seeded_rng = random.Random(2)
SHARED, EDGE, SHORT, NEAR, HIDDEN, TWICE = (
    generate_words(seeded_rng, n) for n in (80, 50, 49, 200, 55, 60)
)
REWORDED = [
    f"new{index}" if index % 48 == 30 else word for index, word in enumerate(NEAR)
]
LOOP = ["again"] * 70
CYCLE = generate_words(seeded_rng, 30)

# Maps doc_id to (injected passage, whether it should be removed).
INJECTED_PASSAGES = {
    1: (HIDDEN[2:-4], False),
    2: (SHARED, False),
    3: (EDGE, False),
    4: (SHORT, False),
    5: (NEAR, False),
    6: (HIDDEN, False),
    7: (TWICE + ["and"] + TWICE, False),
    8: (LOOP, False),
    9: ((CYCLE * 4)[7:90], False),
    10: (HIDDEN, True),
    11: ([word.upper() for word in EDGE], True),
    12: (SHORT, False),
    13: (REWORDED, True),
    14: (NEAR[:40] + ["inserted"] + NEAR[40:], True),
    15: (LOOP + LOOP, True),
    16: (CYCLE * 4, True),
    **dict.fromkeys(range(100, 700), (SHARED, True)),
}
SURROUNDING_WORDS = {
    n: (
        [*generate_words(seeded_rng, 50_000 if n == 100 else 30), f"in{n}"],
        [f"out{n}", *generate_words(seeded_rng, 30)],
    )
    for n in INJECTED_PASSAGES
}


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        (n, SURROUNDING_WORDS[n][0] + passage + SURROUNDING_WORDS[n][1])
        for n, (passage, _) in INJECTED_PASSAGES.items()
    ]
    rows += [
        (20, None),
        (21, ""),
        (22, SHARED),
        (22, SHARED),
        (None, SHARED),
        (23, " as\tit is "),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = remove_repeated_passages(df.withColumn("removed_words", df["text"]))
    assert result_df.dtypes == [*df.dtypes, ("removed_words", "bigint")]
    actual = collect_tuples(result_df, "doc_id", "text", "n_chars", "removed_words")
    assert len(actual) == len(rows) - 1
    return {doc_id: rest for doc_id, *rest in actual}


def test_removes_exact_near_and_hidden_duplicates_but_keeps_first_and_short_passages(
    cleaned,
):
    for doc_id, (passage, should_remove) in INJECTED_PASSAGES.items():
        prefix, suffix = map(" ".join, SURROUNDING_WORDS[doc_id])
        text = (
            f"{prefix}\n{suffix}"
            if should_remove
            else " ".join([prefix, *passage, suffix])
        )
        assert cleaned[doc_id] == [
            text,
            len(text),
            should_remove * len(passage),
        ], doc_id


@pytest.mark.parametrize("block_shingles", [None, 300])
def test_removes_near_duplicates_masked_by_fragments_or_less_similar_variants(
    spark, monkeypatch, block_shingles
):
    if block_shingles:
        monkeypatch.setattr("candlelake.llm.passages._BLOCK_SHINGLES", block_shingles)
    rng, rows = random.Random(7), []
    # Generate synthetic passages with deliberate word substitutions.
    for case in range(20):
        original = generate_words(rng, 80)
        variants = [
            [
                f"loose{start}" if n % 12 == start else word
                for n, word in enumerate(original)
            ]
            for start in (0, 4, 8)
        ]
        masking_texts = (
            variants if case % 2 else [original[:45], original[:45], original[35:]]
        )
        texts = [*masking_texts, original, [*original[:39], "changed", *original[40:]]]
        rows += enumerate(texts, 5 * case)
    actual = collect_tuples(
        remove_repeated_passages(make_documents_df(spark, rows)),
        "doc_id",
        "removed_words",
    )
    assert actual == [(doc_id, 80 * (doc_id % 5 == 4)) for doc_id, _ in rows]


def brute_force_repeated_words(
    texts: list[list[str]], width: int = 46
) -> list[set[int]]:
    """Return each text's word positions that duplicate an earlier text, checking all alignments."""
    shingles = [get_shingles(" ".join(text)) for text in texts]
    removed = [set() for _ in texts]
    for doc_index, current in enumerate(shingles):
        for earlier in (
            earlier
            for earlier in shingles[:doc_index]
            if not set(current).isdisjoint(earlier)
        ):
            for shift in {
                earlier.index(shingle) - pos
                for pos, shingle in enumerate(current)
                if shingle in earlier
            }:
                spans = []
                for pos in range(
                    max(-shift, 0), min(len(current), len(earlier) - shift) - width + 1
                ):
                    left = set(current[pos : pos + width])
                    right = set(earlier[pos + shift :][:width])
                    if 100 * len(left & right) >= 80 * len(left | right):
                        start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                        spans.append((start, pos + width))
                for start, end in spans:
                    aligned_shingles = earlier[start + shift : end + shift]
                    matches = [
                        pos
                        for pos in range(start, end)
                        if current[pos] in aligned_shingles
                    ]
                    if matches[-1] + 1 - matches[0] >= width:
                        removed[doc_index].update(range(matches[0], matches[-1] + 5))
    return removed


def test_removed_words_match_brute_force_for_fragments_and_variants(spark):
    rng, texts = random.Random(3), []
    for _ in range(25):
        original = generate_words(rng, 160)
        for _ in range(14):
            fragment = original[rng.randrange(90) :][: rng.randint(30, 160)]
            fragment = replace_random_words(rng, fragment, rng.choice([0, 0, 1, 2, 6]))
            texts.append(
                [
                    *generate_words(rng, rng.randrange(20)),
                    *fragment,
                    *generate_words(rng, 10),
                ]
            )
    expected = brute_force_repeated_words(texts)
    actual = [set() for _ in texts]
    for doc_id, start, end, _ in repeated_passages(
        make_documents_df(spark, [*enumerate(texts)])
    ).collect():
        actual[doc_id].update(range(start, end))
    assert sum(map(len, expected)) > 10_000
    assert all(
        actual_words <= expected_words
        for actual_words, expected_words in zip(actual, expected)
    )
    # Hashing can miss a near-duplicate when too few of its hashes match.
    assert sum(map(len, actual)) >= 0.998 * sum(map(len, expected))


def test_windows_in_same_bucket_match_only_where_excerpts_overlap():
    base_window = {
        "crowd": 1,
        "origin": 0,
        "low": 0,
        "high": 54,
        "excerpt": bytes(400),
        "cuts": [],
    }
    pivots = {1: -150, 2: 150, 3: 0, 4: 20}
    windows = [
        base_window | {"doc_id": n, "pivot": pivot, "open": n > 2}
        for n, pivot in pivots.items()
    ]
    actual = passages._TileIndex(
        pa.Table.from_pylist(windows), passages.PassageDedupConfig()
    ).passages()
    assert actual.to_pylist() == [
        {"doc_id": 4, "first_word": 20, "end_word": 104, "source_id": 3}
    ]


def test_no_excerpts_are_shuffled_when_documents_share_only_a_short_line(
    spark, monkeypatch
):
    rng = random.Random(4)
    row_counts = []
    original_fn = passages._hidden_repeats
    shared_line = generate_words(rng, 30)
    unique_words = [[f"{n}.{pos}" for pos in range(80)] for n in range(4000)]
    rows = [
        (doc_id, [*words[:40], *shared_line, *words[40:]])
        for doc_id, words in enumerate(unique_words)
    ]

    def spy_hidden_repeats(tiles_df, config):
        row_counts.append(tiles_df.count())
        return original_fn(tiles_df, config)

    monkeypatch.setattr(passages, "_hidden_repeats", spy_hidden_repeats)
    assert repeated_passages(
        make_documents_df(spark, rows)
    ).isEmpty() and row_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    original = generate_words(random.Random(5), 49)
    # The texts share 40 of their 45 shingles, so the Jaccard similarity is exactly 40 / 50.
    df = make_documents_df(
        spark, [(1, original), (2, [*original[:20], "changed", *original[21:]])]
    )
    result_df = repeated_passages(df, passages.PassageDedupConfig(min_words=49))
    assert collect_tuples(result_df) == [(2, 0, 49, 1)]


def test_empty_input_returns_no_rows_and_query_returns_every_document(
    spark, data_folder
):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
    folder = f"{data_folder}/sf0.001"
    before = dict(
        collect_tuples(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    )
    after = collect_tuples(queries.texts_without_repeats(spark, folder))
    assert [(n, len(split_words(text)) + removed) for n, text, removed in after] == [
        (doc_id, len(split_words(text))) for doc_id, text in before.items()
    ]
    assert any(removed for *_, removed in after)


def test_handles_edge_case_rows(cleaned):
    shared_text = " ".join(SHARED)
    assert [cleaned[doc_id] for doc_id in (20, 21, 22, 23, None)] == [
        [None, None, 0],
        ["", 0, 0],
        ["", 0, 80],
        [" as\tit is ", 10, 0],
        [shared_text, len(shared_text), 0],
    ]


def test_finds_all_exact_duplicates_and_each_passage_matches_its_source(
    spark, data_folder
):
    path = data_folder / "sf0.01/documents.parquet"
    texts = dict(
        sorted(
            zip(*pq.read_table(path, columns=["doc_id", "text"]).to_pydict().values())
        )
    )
    removed = {doc_id: set() for doc_id in texts}
    for doc_id, first_word, end_word, source_id in repeated_passages(
        spark.read.parquet(str(path))
    ).collect():
        removed[doc_id].update(range(first_word, end_word))
        passage = set(get_shingles(texts[doc_id])[first_word : end_word - 4])
        assert source_id < doc_id and end_word - first_word >= 50
        assert len(passage & set(get_shingles(texts[source_id]))) >= 0.8 * len(passage)

    first_seen, num_duplicates = {}, 0
    for doc_id, text in texts.items():
        words = split_words(text)
        for start in range(len(words) - 49):
            if (
                first_seen.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                != doc_id
            ):
                num_duplicates += 1
                assert removed[doc_id].issuperset(range(start, start + 50))
    assert num_duplicates > 1000


@pytest.mark.parametrize(
    ("depth", "points"), [(1, range(12)), (2, [2, 3, 4, 5, 9]), (3, [4]), (6, [])]
)
def test_covered_intervals_finds_points_meeting_min_overlap_depth(spark, depth, points):
    intervals = [(4, 9), (0, 5), (2, 4), (9, 11)]
    df = make_df(spark, "spans array<struct<low: int, high: int>>", [(intervals,)])
    actual = df.select(covered_intervals("spans", depth)).first()[0]
    assert {point for low, high in actual for point in range(low, high + 1)} == set(
        points
    )


def test_removing_overlapping_spans_preserves_remaining_whitespace():
    assert remove_word_spans("é  b\nc d e f\tg", [(2, 4), (3, 5)]) == ("é  b\nf\tg", 3)
