"""Validate approximate aggregates against exact results, and models against held-out data."""

import datetime as dt
import math
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from candlelake.analytics import anomalies, forecasts, instruments, segments
from candlelake.operators.enrichment import enrich
from candlelake.operators.series import as_series
from candlelake.queries import plain_sql, research
from candlelake.queries.common import stored_bars
from candlelake.queries.market import approx_return_quantiles, common_stock_filter
from candlelake.queries.snapshots import approx_snapshot_coverage
from candlelake.schemas import BASE_BARS, to_ddl
from tests.support.awkward import make_dates
from tests.support.bars import bars, make_df, collect_tuples
from tests.support.compare import assert_same_rows

HAS_NEXT_BAR_SQL = "WINDOW w AS (PARTITION BY symbol ORDER BY date) QUALIFY lead(date) OVER w IS NOT NULL"


def test_return_quantiles_are_within_rank_error_bound(spark, market):
    series = market.stated("located_series").to_pandas().dropna(subset="daily_return")
    groups = series.groupby(["exchange", series["date"].map(lambda date: date.year)])
    rows = collect_tuples(approx_return_quantiles(spark, market.folder))
    assert len(rows) == len(groups)
    for exchange, year, count, *estimates in rows:
        returns = np.sort(groups.get_group((exchange, year))["daily_return"])
        assert count == len(returns) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            ranks = [
                math.floor((quantile - 0.001) * count),
                math.ceil((quantile + 0.001) * count) + 1,
            ]
            lower_bound, upper_bound = returns[np.clip(ranks, 1, count) - 1]
            assert lower_bound - 1e-12 <= estimate <= upper_bound + 1e-12


def test_coverage_estimates_are_within_five_percent(spark, market):
    exact = market.sql(
        f"""SELECT coalesce(printf('%04d', year), 'ALL') AS period, count(*),
                   count(DISTINCT symbol), count(DISTINCT (symbol, date))
            FROM ({plain_sql.build_sql_statement("clean_bars")}) GROUP BY ROLLUP (year) ORDER BY period"""
    )
    estimated = collect_tuples(approx_snapshot_coverage(spark, market.folder))
    for row, expected in zip(estimated, zip(*exact.to_pydict().values()), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_direction_model_holdout_auc_is_comparable_to_last_return_baseline(
    spark, market
):
    predictions = research.next_day_direction(spark, market.folder).toArrow()
    holdout = market.sql(
        f"""SELECT symbol, date, lead(close) OVER w > close AS went_up, daily_return
            FROM ({plain_sql.build_sql_statement("enrich_bars")}) {HAS_NEXT_BAR_SQL} AND date >= '2024-07-01'"""
    )
    assert_same_rows(
        predictions.drop_columns("probability"), holdout.drop_columns("daily_return")
    )
    pdf = predictions.to_pandas().merge(holdout.to_pandas())
    assert pdf["probability"].between(0, 1).all()
    baseline_auc = compute_roc_auc(pdf["daily_return"].fillna(0), pdf["went_up"])
    assert compute_roc_auc(pdf["probability"], pdf["went_up"]) >= baseline_auc - 0.02


def test_volume_model_beats_naive_baseline(spark, market):
    forecast = research.volume_forecast(spark, market.folder).toArrow()
    holdout = market.sql(
        f"""SELECT symbol, date, ln(1 + lead(volume) OVER w) AS actual, ln(1 + volume) AS naive
            FROM ({plain_sql.build_sql_statement("price_series")})
            {HAS_NEXT_BAR_SQL} AND bar_no >= 10 AND date >= '2024-07-01'"""
    )
    assert_same_rows(forecast.drop_columns("predicted"), holdout)
    actual, naive, predicted = (
        forecast[c].to_numpy() for c in ("actual", "naive", "predicted")
    )
    assert np.mean((predicted - actual) ** 2) < np.mean((naive - actual) ** 2)


@pytest.mark.parametrize(
    ("prepare", "model"),
    [(enrich, forecasts.next_day_direction), (as_series, forecasts.volume_forecast)],
)
def test_forecasts_have_no_lookahead_bias(spark, tables, prepare, model):
    bars_df = stored_bars(spark, tables.folder)
    is_future = col("date") > dt.date(2024, 9, 1)
    noise = when(is_future, 1 + F.abs(F.hash("date") % 9)).otherwise(1)
    perturbed_df = bars_df.withColumns(
        {name: col(name) * noise for name in ("close", "volume")}
    )
    scores = [
        model(prepare(df), research.TRAINING_CUTOFF) for df in (bars_df, perturbed_df)
    ]
    before, after = (
        collect_tuples(df.where(~is_future), "symbol", "date", df.columns[-1])
        for df in scores
    )
    assert before and before == after


def test_forecasts_are_neutral_without_training_data(spark):
    bars_df = bars(spark, A=range(1, 25))
    cutoff = dt.date(2000, 1, 1)
    direction = forecasts.next_day_direction(enrich(bars_df), cutoff)
    assert set(collect_tuples(direction, "probability")) == {(0.5,)}
    volumes = forecasts.volume_forecast(as_series(bars_df), cutoff)
    assert [row.predicted for row in volumes.collect()] == pytest.approx(
        [math.log(101)] * 14
    )


def test_direction_model_trains_on_short_series_but_scores_only_long_series(spark):
    cutoff = dt.date(2024, 1, 10)
    rising_df = bars(spark, SHORT=[1, 2, 3, 4, 3, 4, 5, 6]).union(
        bars(spark, cutoff, A=range(1, 22))
    )
    scores = collect_tuples(
        forecasts.next_day_direction(enrich(rising_df, min_bars=1), cutoff)
    )
    assert [symbol for symbol, *_ in scores] == ["A"] * 20
    assert all(probability != 0.5 for *_, probability in scores)


def test_segments_are_compact_and_deterministic(spark, market):
    result = research.symbol_segments(spark, market.folder)
    expected_features = market.sql(
        f"""SELECT symbol, stddev_samp(ln(close / previous_close)) AS volatility,
                   avg(ln(1 + volume)) AS log_volume, avg((volume = 0)::INT) AS idle_share
            FROM ({plain_sql.build_sql_statement("price_series")}) GROUP BY symbol HAVING count(*) >= 60"""
    )
    assert_same_rows(result.drop("segment"), expected_features)
    assert_same_rows(
        segments.segment_symbols(result.drop("segment").repartition(5)), result
    )

    pdf = result.toArrow().to_pandas()
    features = pdf[list(segments.FEATURE_COLUMNS)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(pdf["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) == pdf["segment"]).mean() >= 0.98
    assert (
        distances[pdf.index, pdf["segment"]].sum()
        <= (standardized.to_numpy() ** 2).sum() / 2
    )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_few_distinct_points_get_one_segment_each(spark, distinct):
    rows = [(f"S{n}", 0.1, float(n**3 if n < distinct else 0), 0.0) for n in range(60)]
    schema = {"symbol": "string"} | dict.fromkeys(segments.FEATURE_COLUMNS, "double")
    features = make_df(spark, to_ddl(schema), rows)
    assert (
        len(set(collect_tuples(segments.segment_symbols(features), "segment")))
        == distinct
    )


def test_injected_anomalies_rank_above_normal_bars(spark):
    rng = np.random.default_rng(5)
    closes = 50 * np.exp(np.cumsum(rng.normal(0, 0.015, 300)))
    volumes = np.exp(rng.normal(9, 0.4, 300))
    # Inject anomalies: a misplaced decimal point, a stock split, a volume spike and swapped high/low.
    closes[50] *= 10
    closes[120:] /= 2
    volumes[200] *= 1000
    highs, lows = closes * 1.01, closes * 0.99
    highs[250], lows[250] = lows[250], highs[250]
    rows = list(zip(["A"] * 300, make_dates(300), closes, highs, lows, closes, volumes))
    bars_df = make_df(spark, to_ddl(BASE_BARS), rows).unionByName(
        bars(spark, FLAT=[5] * 30, ONE=[5])
    )

    ranked = collect_tuples(
        anomalies.score_bars(as_series(bars_df)), "rank", "date", "reason"
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, 332))
    assert {make_dates(300).index(date): reason for _, date, reason in ranked[:5]} == {
        50: "price_spike",
        51: "spike_reversal",
        120: "price_jump",
        200: "unusual_volume",
        250: "impossible_prices",
    }
    assert not any(reason for _, _, reason in ranked[5:])


def test_anomaly_scores_cover_all_bars_and_flag_every_audited_jump(spark, market):
    scores = research.bar_anomaly_scores(spark, market.folder).toArrow().to_pandas()
    assert (
        len(scores) == len(market.stated("current_bars"))
        and np.isfinite(scores["score"]).all()
    )
    jumps = market.stated("bar_quality_audit").to_pandas().query("fault == 'jump'")
    assert jumps.merge(scores)["reason"].notna().all()
    assert scores["reason"].notna().mean() < 0.03


def test_instrument_type_is_inferred_from_ticker(spark):
    symbols_by_kind = {
        "share": ["ABC", "C32", "CABCD", "FUE", "NAN", "00000008"],
        "warrant": ["CABC2401", "CABCDE2401", "CA1B2401"],
        "bond": ["ABC12509", "AB2131012", "CAB121029"],
        "fund": ["FUEABC30", "E1ABCD30"],
        "preferred": ["ABC-P"],
    }
    expected = sorted(
        (symbol, kind)
        for kind, symbols in symbols_by_kind.items()
        for symbol in symbols
    )
    df = make_df(spark, "symbol string, kind string", expected)
    assert (
        collect_tuples(df.withColumn("kind", instruments.instrument_type())) == expected
    )


def test_common_stock_filter_keeps_or_drops_all_bars_per_symbol(spark, market):
    filtered = common_stock_filter(spark, market.folder).toArrow()
    stock_symbols = set(filtered["symbol"].to_pylist())
    stored_rows = market.rows("stored_bars")
    assert_same_rows(
        filtered, [row for row in stored_rows if row["symbol"] in stock_symbols]
    )
    kind_by_symbol = {
        s: "share"
        for row in stored_rows
        if (s := row["symbol"]).isalpha() or s.isdigit()
    }
    for notice in sorted(
        market.rows("instruments"), key=itemgetter("published_at", "notice_id")
    ):
        if kind := (notice["kind"] or "").strip().lower():
            kind_by_symbol[(notice["symbol"] or "").strip().upper()] = kind
    assert stock_symbols == {
        row["symbol"]
        for row in stored_rows
        if kind_by_symbol.get(row["symbol"]) == "share"
    }
