import csv
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from candlelake.functions.csv import has_open_quote, join_csv, split_csv
from candlelake.functions.numbers import nullify_non_finite, parse_decimal, zero_fill
from candlelake.operators.cleaning import clean_bars, find_rejected_records
from candlelake.schemas import RAW_BARS, to_ddl
from tests.support.bars import make_df, collect_tuples

few_large_examples = settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)

# Synthetic malformed records, mapped to their rejection reason (None if accepted).
RECORDS = {
    "aaa ,20240102,10,11,9,10.8,1200": None,
    "AAA,20240103,x,11,9,10,500": None,
    "AAA,20240104,0,11,9,10,0": None,
    "AAA,20240105,10,8,12,10,100": None,
    "AAA,20240108,10,11,9,0,100": "close_not_positive",
    "AAA,20240109,10,11,9,NaN,100": "no_close",
    "AAA,20240110,10,11,9,1d,100": "no_close",
    "AAA,20240111,10,11,9,inf,100": "no_close",
    "AAA,20240112,10,11,9,10,-1": "negative_volume",
    "AAA,20240115,10,11,9,10,": "no_volume",
    "AAA,,10,11,9,10,100": "no_date",
    "AAA,20240230,10,11,9,0,100": "bad_date",
    ",20240230,10,11,9,10,100": "no_symbol",
}


def text_batches(alphabet):
    """Return a strategy for batches of short strings, so one Spark job checks many inputs."""
    return st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(2000)
        ]
    )


def evaluate(spark, values, *columns):
    df = make_df(spark, "text string", [(value,) for value in values])
    return [tuple(row) for row in df.select(*columns).collect()]


def test_records_are_cleaned_or_rejected_with_first_matching_reason(spark):
    raw_df = make_df(
        spark, to_ddl(RAW_BARS), [(1, n, *r.split(",")) for n, r in enumerate(RECORDS)]
    )
    expected_reasons = [
        (n, reason) for n, reason in enumerate(RECORDS.values()) if reason
    ]
    assert (
        collect_tuples(find_rejected_records(raw_df), "line_no", "reason")
        == expected_reasons
    )
    valid_rows = collect_tuples(clean_bars(raw_df), "line_no", "symbol", "open")
    assert valid_rows == [
        (0, "AAA", 10),
        (1, "AAA", None),
        (2, "AAA", 0),
        (3, "AAA", 10),
    ]


@few_large_examples
@given(text_batches("0199..eE+- df\txp"))
def test_parse_decimal_accepts_only_finite_decimal_literals(spark, values):
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    expected = [
        (
            (
                float(v)
                if decimal_pattern.fullmatch(v) and math.isfinite(float(v))
                else None
            ),
        )
        for v in values
    ]
    assert evaluate(spark, values, parse_decimal("text")) == expected


@few_large_examples
@given(text_batches('a ,,""\\đ'))
def test_split_csv_matches_stdlib_csv_reader(spark, values):
    line = col("text")
    results = evaluate(spark, values, split_csv(line), has_open_quote(line))
    for value, (fields, is_unterminated) in zip(values, results):
        records = list(csv.reader([value, "next"]))
        assert is_unterminated == (len(records) == 1), value
        assert is_unterminated or fields == (records[0] or [""]), value


@few_large_examples
@given(text_batches('a ,"%'))
def test_join_csv_and_split_csv_round_trip(spark, values):
    parsed = evaluate(spark, values, split_csv(join_csv("text", "text")))
    assert parsed == [([value, value],) for value in values]


def test_split_csv_handles_very_long_quoted_field(spark):
    line = '"' + 'a"",' * 100_000 + '",end'
    assert evaluate(spark, [line], split_csv(col("text"))) == [
        (['a",' * 100_000, "end"],)
    ]


def test_non_finite_values_become_null_or_zero(spark):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    df = make_df(spark, "n int, x double", list(enumerate(values)))
    assert [x for _, x in collect_tuples(nullify_non_finite(df))] == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert [x for _, x in collect_tuples(zero_fill(df))] == [1.5, 0, 0, 0, 0]
