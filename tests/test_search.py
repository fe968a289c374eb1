"""Tests that bulk search matches brute-force results while pruning candidates and avoiding skew."""

import random
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from candlelake.operators.postings import PostingLists, intersection
from candlelake.operators.search import find_matching_symbols
from tests.support.bars import make_df, collect_tuples


def run_symbol_search(spark, terms, symbols, limit=3, **options):
    terms = make_df(spark, "term string", [(term,) for term in terms])
    index = make_df(spark, "symbol string", [(symbol,) for symbol in symbols])
    return find_matching_symbols(terms, index, limit, **options)


def words(alphabet, length):
    return ["".join(chars) for chars in product(alphabet, repeat=length)]


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_search_returns_first_matches_without_false_positives(spark, tile_rows):
    rng = random.Random(1)
    terms = {
        "".join(rng.choices("AAB😀%%_\\", k=rng.randint(1, 11))) for _ in range(600)
    }
    symbols = {
        "".join(rng.choices("AaB😀%_\\\n", k=rng.randrange(14))) for _ in range(300)
    }
    actual = {term: [] for term in terms}
    for term, symbol in collect_tuples(
        run_symbol_search(spark, terms, symbols, tile_rows=tile_rows)
    ):
        actual[term].append(symbol)
    for term in terms:
        pattern = re.compile(
            re.escape(term).replace("%", ".*").replace("_", "."), re.DOTALL
        )
        expected = [
            symbol for symbol in sorted(symbols) if pattern.search(symbol.upper())
        ]
        assert actual[term][:3] == expected[:3] and set(actual[term]) <= set(
            expected
        ), term


def test_rows_per_term_do_not_exceed_limit(spark):
    terms = ["A", "%AB%", "A_B", "A_B_C", "%", "_%_", "__", "A%B", "AB%C_%A"]
    assert run_symbol_search(spark, terms, words("ABC", 7)).count() == 3 * len(terms)


def test_hot_key_is_distributed_across_tasks(spark, many_tasks):
    terms = [f"A%{'_' * count}" for count in range(1, 6)]
    matches_df = run_symbol_search(spark, terms, words("AB", 10), tile_rows=25)
    sizes = [
        size for _, size in matches_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == len(terms) * 3 * 41 and max(sizes) < sum(sizes) / 3


@given(st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=4))
def test_sorted_list_intersection_matches_set_intersection(sets):
    assert list(intersection([sorted(values) for values in sets])) == sorted(
        set.intersection(*sets)
    )


@pytest.mark.parametrize(
    ("term", "answers"), [("A%B", 20), ("AB%C%D", 20), ("A%B%C%D%E%F", 1)]
)
def test_term_with_inner_wildcard_checks_few_extra_candidates(term, answers):
    postings, checked_ids = PostingLists(), []
    for symbol in words("ABCDEF", 6):
        postings.add(symbol)
    original_candidates = postings.candidates
    postings.candidates = lambda term: (
        checked_ids.append(n) or n for n in original_candidates(term)
    )
    assert len(list(postings.first_matches(term, 20))) == answers
    assert len(checked_ids) <= answers + 5
