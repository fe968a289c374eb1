"""Test byte repeat detection against brute-force window and substring counts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake.llm import queries
from candlelake.llm.byte_repeats import (
    maximal_repeats,
    remove_byte_repeats,
    repeated_spans,
)
from candlelake.llm.interval_tree import build_enhanced_suffix_array
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support.bars import collect_tuples


def brute_force_repeat_spans(
    texts: dict[int, str | None], width: int
) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + width] for text in encoded.values() for i in range(len(text))
    )
    spans = {doc_id: [] for doc_id in encoded}
    for doc_id, text in encoded.items():
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                extends_previous = spans[doc_id] and spans[doc_id][-1][1] >= i
                spans[doc_id].append(
                    (spans[doc_id].pop()[0] if extends_previous else i, i + width)
                )
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("ab\0", min_size=3, max_size=14).map(str.encode), min_size=1, max_size=5
    )
)
def test_interval_tree_maximal_repeats_match_brute_force(strings):
    occurrences_by_substring = defaultdict(list)
    for string_id, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                context = (
                    string[:start][-1:] or string_id,
                    string[end : end + 1] or string_id,
                )
                occurrences_by_substring[string[start:end]].append(
                    (string_id, start, *context)
                )
    expected = [
        (len(substring), [occurrence[:2] for occurrence in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        )
    ]
    suffix_array = build_enhanced_suffix_array(strings, np.zeros(len(strings), bool), 3)
    actual = [
        (length, sorted(zip(suffix_array.strings[lo:hi], suffix_array.starts[lo:hi])))
        for length, lo, hi in suffix_array.maximal_repeats(3)
    ]
    assert sorted(actual) == sorted(expected)


def make_mixed_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    passage = generate_words(rng, 60, "de")
    line = generate_words(rng, 12)
    texts = [None, "", "a" * 199, "b" * 200, "c" * 201, "xy\0" * 300]
    texts += ["é" * 100 + "!", "?" + "é" * 100]
    texts += [" ".join(replace_random_words(rng, passage, n % 4)) for n in range(30)]
    texts += [
        " ".join([*generate_words(rng, 20), *line, *generate_words(rng, 20)])
        for _ in range(20)
    ]
    texts += [
        " ".join(
            [
                *generate_words(rng, 12_000),
                *passage[5:50],
                *generate_words(rng, 9_000),
                *passage,
            ]
        )
    ]
    # The two halves would match the full text only if windows crossed document boundaries.
    full_text = " ".join(generate_words(rng, 50))[:300]
    return dict(enumerate([*texts, full_text[:150], full_text[150:], full_text]))


@pytest.mark.parametrize(("width", "bucket_pieces"), [(200, 4096), (200, 1), (23, 50)])
def test_removal_matches_brute_force_for_any_bucket_size(spark, width, bucket_pieces):
    texts = make_mixed_corpus()
    docs = with_conflicting_columns(make_documents_df(spark, list(texts.items())))
    expected = brute_force_repeat_spans(texts, width)
    assert collect_tuples(remove_byte_repeats(docs, width, bucket_pieces)) == [
        (
            doc_id,
            len((text or "").encode()),
            expected[doc_id],
            remove_spans(text, expected[doc_id]),
        )
        for doc_id, text in texts.items()
    ]


def test_repeat_groups_are_globally_maximal_and_cover_all_repeated_windows(spark):
    passage = " ".join(generate_words(random.Random(2), 900))
    texts = make_mixed_corpus() | {
        -1: f"1{passage}",
        -2: f"22{passage}2",
        -3: passage[1000:4000],
    }
    groups = defaultdict(list)
    for row in maximal_repeats(make_documents_df(spark, list(texts.items()))).collect():
        groups[row.repeat_id, row.length, row.occurrences].append(
            (row.doc_id, row.start)
        )
    actual = sorted(
        (length, count, sorted(positions))
        for (_, length, count), positions in groups.items()
    )
    assert (len(passage), 2, [(-2, 2), (-1, 1)]) in actual
    assert (3000, 3, [(-3, 0), (-2, 1002), (-1, 1001)]) in actual

    encoded = {
        doc_id: text.encode()
        for doc_id, text in texts.items()
        if text and len(text.encode()) >= 200
    }
    suffix_array = build_enhanced_suffix_array(
        list(encoded.values()), np.zeros(len(encoded), bool), 200
    )
    positions = list(
        zip(np.array(list(encoded))[suffix_array.strings], suffix_array.starts)
    )
    window_counts = Counter(
        text[i : i + 200] for text in encoded.values() for i in range(len(text))
    )
    for length, lo, hi in suffix_array.maximal_repeats(200):
        group, (doc_id, start) = (length, hi - lo, sorted(positions[lo:hi])), positions[
            lo
        ]
        if group in actual:
            actual.remove(group)
        else:
            repeat_windows = (
                encoded[doc_id][i : i + 200] for i in range(start, start + length - 199)
            )
            assert min(map(window_counts.get, repeat_windows)) > hi - lo
    assert not actual


def test_deduplicates_rows_and_excludes_null_ids_from_matching(spark):
    text = " ".join(generate_words(random.Random(3), 80))
    docs = make_documents_df(spark, [(1, text), (1, text), (None, text), (2, None)])
    actual = collect_tuples(remove_byte_repeats(docs), "doc_id", "kept")
    assert actual == [(None, text.encode()), (1, text.encode()), (2, b"")]


@pytest.mark.parametrize(
    "operator", [remove_byte_repeats, repeated_spans, maximal_repeats]
)
def test_empty_input_returns_empty_output(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()


def test_byte_repeat_digests_match_brute_force(spark, data_folder):
    folder = data_folder / "sf0.001"
    table = pq.read_table(folder / "documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = []
    for doc_id, spans in sorted(brute_force_repeat_spans(texts, 200).items()):
        size = len((texts[doc_id] or "").encode())
        deduplicated = remove_spans(texts[doc_id], spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append((doc_id, size, size - len(deduplicated), len(spans), digest))
    assert any(row[2] for row in expected)
    assert collect_tuples(queries.byte_repeat_digests(spark, str(folder))) == expected
