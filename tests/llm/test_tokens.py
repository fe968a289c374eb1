"""Tests for token IDs, sequence packing and token totals against the tokenizers library."""

import os
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake.llm import queries
from candlelake.llm.packing import pack_documents, packed_sequences, plan_packs
from candlelake.llm.token_counts import TokenRollup, count_tokens
from candlelake.llm.tokens import DEFAULT_VOCABULARY, load_tokenizer
from candlelake.workspace import SharedPath
from tests.llm.samples import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.bars import make_df, collect_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encode(spark, tokenizer):
    return tokenizer.encoder(spark)


@pytest.fixture(scope="module")
def true_ids():
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u3000aZ9é中😀'.",
    "'ll",
    "  ",
    "<|endoftext|>",
    "\u0301",
    "the",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_token_ids_match_tokenizers_library(encode, true_ids, text):
    assert encode(text).tolist() == true_ids(text)


def test_long_whitespace_runs_match_tokenizers_library(encode, true_ids):
    text = "a" + "\n" * 120_001 + " b" + " \n" * 9000 + "c" + "\n" * 20_000
    assert encode(text).tolist() == true_ids(text)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer("word_bpe_49k.json")


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 40)))
def test_packing_plan_assigns_each_rank_once_without_gaps(histogram):
    ranks = {length: [] for length in histogram}
    sequence_lengths = Counter()
    for length, first_rank, num_packs, first_sequence, offset in plan_packs(
        histogram, 16
    ):
        ranks[length] += range(first_rank, first_rank + num_packs)
        for sequence_id in range(first_sequence, first_sequence + num_packs):
            assert sequence_lengths[sequence_id] == offset <= 16 - length
            sequence_lengths[sequence_id] += length
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_plan_matches_sequential_greedy_packing(histogram):
    pack_sizes = []
    for length in sorted(histogram, reverse=True):
        for remaining in range(histogram[length], 0, -1):
            if not pack_sizes or min(pack_sizes) + length > 32:
                pack_sizes += [0] * -(-remaining // (32 // length))
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
    planned_sizes = Counter()
    for length, _, num_packs, first_sequence, _ in plan_packs(histogram, 32):
        planned_sizes.update(
            dict.fromkeys(range(first_sequence, first_sequence + num_packs), length)
        )
    assert sorted(planned_sizes.values()) == sorted(pack_sizes)


def test_packing_query_covers_all_tokens_and_empty_input_returns_no_sequences(
    spark, data_folder, tokenizer, true_ids
):
    folder, expected = f"{data_folder}/sf0.001", []
    for doc_id, text in collect_tuples(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    ):
        ids = np.array([*true_ids(text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            expected.append(
                (doc_id, start, zlib.crc32(ids[start : start + 1024]), len(ids))
            )
    pieces_df = queries.packed_pieces(spark, folder)
    assert (
        collect_tuples(pieces_df, "doc_id", "start", "ids_crc32", "doc_tokens")
        == expected
    )
    assert packed_sequences(make_documents_df(spark, []), tokenizer).isEmpty()


def test_change_feed_totals_reflect_latest_state_and_replay_is_idempotent(
    spark, tmp_path, tokenizer, true_ids
):
    changes = [
        (7, 1, "revised and longer", "en", "books", None),
        (7, 2, None, None, None, True),
        (3, 1, "draft", "en", "web", False),
        (3, 2, "withdrawn", "en", "web", False),
        (3, 3, None, None, "web", False),
        (None, 4, "never committed", "en", "web", False),
    ]
    schema = "batch_id int, doc_id long, text string, lang string, source string, deleted boolean"
    feed_df = make_df(spark, schema, changes)
    totals_df = (
        queries.feed_totals(feed_df)
        .filter(f"tokenizer = '{tokenizer.version}'")
        .drop("tokenizer")
    )
    assert collect_tuples(totals_df) == [
        ("books", "en", 1, len(true_ids(changes[0][2]))),
        ("web", None, 1, 0),
    ]
    rollup = TokenRollup(spark, str(tmp_path))
    assert [rollup.apply_feed(feed_df.limit(2), [tokenizer]) for _ in range(2)] == [
        [7],
        [],
    ]


def test_short_pieces_of_equal_length_are_packed_together():
    assert (
        max(p.first_sequence + p.packs for p in plan_packs({4: 10**12}, 16))
        == 10**12 // 4
    )


def test_packs_each_token_once_with_low_padding_overhead(
    spark, tokenizer, true_ids, many_tasks
):
    rng = random.Random(3)
    rows = [
        (n, " ".join(generate_words(rng, rng.randrange(120), "fr"))) for n in range(300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, " the" * 255),
        (303, "long " * 30_000),
        (None, "no id"),
    ]
    rows += [(304, "repeated row")] * 150
    df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces = (
        pack_documents(df, tokenizer, 256).orderBy("sequence_id", "offset").collect()
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*true_ids(text), 0], "<u4")
        for start in range(0, len(ids), 256):
            piece = ids[start : start + 256]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    assert Counter(piece[:5] for piece in pieces) == expected
    for index, (sequence_id, sequence_pieces) in enumerate(
        groupby(pieces, lambda p: p.sequence_id)
    ):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert index == sequence_id and sum(lengths) <= 256
        assert list(offsets) == [0, *np.cumsum(lengths[:-1])]
    assert sum(piece.length for piece in pieces) > 0.98 * 256 * (
        pieces[-1].sequence_id + 1
    )


def test_sequences_contain_document_tokens_followed_by_padding(
    spark, tokenizer, true_ids
):
    rows = [(1, "one two three four"), (2, "x"), (2, "x"), (None, None)]
    actual = Counter()
    for row in packed_sequences(
        make_documents_df(spark, rows), tokenizer, 8, pad_id=7
    ).collect():
        *pieces, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        assert padding.tolist() == [7] * (8 - sum(row.lengths))
        actual.update(
            (doc_id, *ids) for doc_id, ids in zip(row.doc_ids, pieces, strict=True)
        )
    assert actual == Counter((doc_id, *true_ids(text), 0) for doc_id, text in rows)


def test_totals_reflect_upserts_and_deletes_and_ignore_replayed_batches(
    spark, tmp_path, tokenizer, true_ids, monkeypatch
):
    def make_counts_df(*rows):
        return count_tokens(
            with_conflicting_columns(make_documents_df(spark, list(rows))), [tokenizer]
        )

    def assert_totals_match(*rows):
        groups = {(source, lang) for _, _, lang, source in rows}
        texts_by_group = {
            group: [row[1] for row in rows if (row[3], row[2]) == group]
            for group in groups
        }
        assert set(collect_tuples(TokenRollup(spark, str(tmp_path)).totals())) == {
            (
                *group,
                tokenizer.version,
                len(texts),
                sum(len(true_ids(text)) for text in texts),
            )
            for group, texts in texts_by_group.items()
        }

    rollup = TokenRollup(spark, str(tmp_path))
    assert_totals_match()
    unchanged_rows = [
        (1, "long " * 50_000, "en", "a"),
        (2, None, None, None),
        (None, "no id", "en", "a"),
    ]
    first_batch = [
        *unchanged_rows,
        (3, "", "de", "b"),
        (4, "twice", "fr", "c"),
        (4, "twice", "fr", "c"),
    ]
    assert rollup.commit(7, make_counts_df(*first_batch))
    assert_totals_match(*first_batch)

    second_batch = [(3, "now with text", "en", "a"), (5, "new", "es", "b")]
    deleted_df = make_df(spark, "doc_id long", [(4,), (4,), (99,), (None,)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "touch", lambda _: 1 / 0)
        rollup.commit(5, make_counts_df(*second_batch), deleted_df)
    assert_totals_match(*first_batch)
    assert rollup.commit(5, make_counts_df(*second_batch), deleted_df)
    assert not rollup.commit(7, make_counts_df(*first_batch))
    assert rollup.commit(8, make_counts_df(), deleted_df)
    assert_totals_match(*unchanged_rows, *second_batch)
    assert rollup.batches() == [7, 5, 8]


def test_totals_are_tracked_per_tokenizer_version(spark, tmp_path, tokenizer):
    new_tokenizer = load_tokenizer("byte_bpe_multi_50k.tiktoken")
    rollup = TokenRollup(spark, str(tmp_path))
    df = make_documents_df(spark, [(1, "a"), (2, "b")])
    rollup.commit(1, count_tokens(df, [tokenizer]))
    rollup.commit(2, count_tokens(df, [new_tokenizer]))
    rollup.commit(3, deleted=df.filter("doc_id = 2"))
    totals = collect_tuples(rollup.totals(), "tokenizer", "documents")
    assert totals == [(tokenizer.version, 1), (new_tokenizer.version, 1)]


def test_commits_after_snapshot_do_not_read_earlier_deltas(spark, tmp_path):
    def make_counts_df(*pairs):
        schema = (
            "doc_id long, source string, lang string, tokenizer string, tokens long"
        )
        return make_df(
            spark,
            schema,
            [(doc_id, "a", "en", "v", tokens) for doc_id, tokens in pairs],
        )

    rollup = TokenRollup(spark, str(tmp_path), snapshot_every=2)
    rollup.commit(1, make_counts_df((1, 10), (2, 20), (3, 30), (None, 5)))
    rollup.commit(2, make_counts_df((2, 200)))
    pre_snapshot_files = list(tmp_path.glob("deltas/*/*.parquet"))
    rollup.commit(3, make_counts_df((3, 300), (4, 40)))
    for file in pre_snapshot_files:
        file.write_text("Damaged on purpose, so that reading it fails.")
    rollup.commit(
        4, make_counts_df((2, 2000)), deleted=make_df(spark, "doc_id long", [(1,)])
    )
    rollup.commit(5, make_counts_df((3, 3000)))
    assert collect_tuples(rollup.totals(), "documents", "tokens") == [
        (4, 2000 + 3000 + 40 + 5)
    ]
