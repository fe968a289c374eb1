import math

import pytest
from pytest import approx

from candlelake.analytics.performance import rolling_beta
from candlelake.operators import indicators
from candlelake.operators.enrichment import enrich
from candlelake.operators.series import as_series, with_year
from candlelake.queries.common import stored_bars
from candlelake.schemas import ENRICHED_BARS, INDICATORS
from tests.support.bars import bars, get_physical_plan, collect_tuples
from tests.support.compare import assert_same_rows


def column(df, name):
    return [value for _, value in collect_tuples(df, "date", name)]


def with_window_indicators(unique_bars):
    return (
        as_series(with_year(unique_bars))
        .transform(indicators.with_moving_averages)
        .transform(indicators.with_bollinger_bands)
        .transform(indicators.with_volume_indicators)
        .transform(indicators.with_rsi)
        .transform(indicators.with_macd)
        .transform(indicators.with_price_change)
        .select(*ENRICHED_BARS)
    )


def test_exponential_indicators_match_hand_computed_values(spark):
    series = as_series(bars(spark, A=[10, 11, 13, 12, 12, 15]))
    rows = (
        indicators.with_query_indicators(indicators.with_macd(series))
        .orderBy("date")
        .collect()
    )
    expected = {
        "ma20": [10, 10.5, 11.333333, 11.5, 11.6, 12.166667],
        "ema_12": [10, 10.541667, 11.501155, 11.658621, 11.751372, 12.540960],
        "ema_26": [10, 10.519231, 11.410547, 11.575332, 11.673815, 12.340023],
        "macd_signal": [0, 0.012464, 0.044490, 0.057633, 0.063560, 0.100797],
        "rsi14": [None, 100, 100, 73.113855, 73.113855, 86.108560],
    }
    for name, values in expected.items():
        assert [row[name] for row in rows] == approx(values, abs=1e-6), name


def test_rising_falling_flat_and_short_series(spark):
    closes = {
        "UP": range(1, 21),
        "DOWN": range(20, 0, -1),
        "FLAT": [7] * 20,
        "SHORT": [7] * 19,
    }
    rows = enrich(bars(spark, **closes)).orderBy("date").collect()
    up, down, flat, short = (
        [row for row in rows if row.symbol == symbol] for symbol in closes
    )
    assert [row.rsi for row in up] == [None] * 13 + [100] * 7
    assert [row.rsi for row in down] == [None] * 13 + [0] * 7
    assert (up[-1].ma_5, up[-1].ma_10, up[-1].ma_20, up[-1].ma_50) == (
        18,
        15.5,
        10.5,
        None,
    )
    assert (up[-1].bb_upper, up[-1].bb_lower) == approx(
        (22.332160, -1.332160), abs=1e-6
    )
    assert (flat[-1].rsi, flat[-1].bb_upper, flat[-1].bb_lower) == (None, 7, 7)
    assert short == []


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_single_pass_enrichment_matches_window_functions_for_any_batch_size(
    spark, tables, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    bars_df = stored_bars(spark, tables.folder)
    assert_same_rows(enrich(bars_df, min_bars=1), with_window_indicators(bars_df))


def test_ema_does_not_truncate_history_on_long_series(spark):
    bars_df = bars(spark, A=[1e200] + [1e-200] * 7000)
    decay = 25 / 27
    expected_ema = approx(1e200 * decay**7000 * (1 - decay), rel=1e-9, abs=0)
    assert column(enrich(bars_df), "ema_26")[-1] == expected_ema
    assert (
        column(indicators.with_macd(as_series(bars_df)), "ema_26")[-1] == expected_ema
    )


def test_extreme_prices_yield_nulls_without_affecting_other_symbols(spark):
    baseline_df = enrich(bars(spark, B=range(1, 31)))
    combined_df = enrich(bars(spark, A=[1e308, 1e-308] * 15, B=range(1, 31)))
    values = [row[name] for row in combined_df.collect() for name in INDICATORS]
    assert all(value is None or math.isfinite(value) for value in values)
    assert_same_rows(combined_df.filter("symbol = 'B'"), baseline_df)


def test_window_indicators_use_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(with_window_indicators(bars(spark, A=[1, 2], B=[1])))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("returns", [7, 12])
def test_beta_with_constant_symbol_or_benchmark_returns(spark, returns):
    varying_closes = [10 + (day * day) % 7 for day in range(returns + 1)]
    doubling_closes = [2**day for day in range(returns + 1)]
    series = as_series(
        bars(
            spark,
            MARKET=varying_closes,
            SAME=[3 * x for x in varying_closes],
            STEADY=doubling_closes,
        )
    )
    columns = ("symbol", "beta", "correlation")
    same_row, steady_row = collect_tuples(
        rolling_beta(series, "MARKET", returns), *columns
    )
    assert (same_row, steady_row) == (
        ("SAME", approx(1), approx(1)),
        ("STEADY", 0, None),
    )
    steady_benchmark_rows = collect_tuples(
        rolling_beta(series, "STEADY", returns), *columns
    )
    assert steady_benchmark_rows == [("MARKET", None, None), ("SAME", None, None)]
