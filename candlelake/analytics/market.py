"""Market-wide dashboard aggregates. ``series`` arguments are the result of ``series.as_series``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    percentile_approx,
    product,
    struct,
    trunc,
    year,
)

from candlelake.functions.windows import (
    date_window,
    expanding_window,
    lagged_tile_aggregates,
    unbounded_window,
)
from candlelake.operators.exchanges import attach_exchange
from candlelake.operators.indicators import with_moving_averages
from candlelake.operators.ranking import top_n_per_group
from candlelake.schemas import BAR_VALUES

TIMEFRAMES = ("week", "month", "year")
TRADING_DAYS_PER_YEAR = 252
DAYS_IN_52_WEEKS = 364

# Differences below this fraction of the price are treated as floating-point noise.
FLOAT_TOLERANCE = 1e-9


def market_overview(series: DataFrame, exchange_map: DataFrame) -> DataFrame:
    """Aggregate advancers, decliners, unchanged, volume and turnover by exchange and date."""
    return (
        attach_exchange(series, exchange_map)
        .groupBy("exchange", "date")
        .agg(
            expr("count(*) AS symbols"),
            expr("count_if(close > previous_close) AS advancers"),
            expr("count_if(close < previous_close) AS decliners"),
            expr("count_if(close = previous_close) AS unchanged"),
            expr("sum(volume) AS volume"),
            expr("sum(close * volume) AS turnover"),
        )
    )


def top_movers(series: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` ``gainers``, ``losers`` and ``most_active`` symbols per date."""
    unpivot_expr = "stack(3, 'gainers', daily_return, 'losers', -daily_return, 'most_active', volume)"
    output_columns = ("symbol", "close", "volume", "daily_return")
    candidates_df = series.selectExpr(
        "date", *output_columns, f"{unpivot_expr} AS (board, score)"
    ).filter("score > 0")
    ranked_df = top_n_per_group(
        candidates_df, ["date", "board"], [desc("score"), "symbol"], count
    )
    return ranked_df.select("date", "board", "position", *output_columns)


def latest_quotes(series: DataFrame, exchange_map: DataFrame) -> DataFrame:
    """Return each symbol's latest bar, daily return, 52-week range and staleness in days."""
    quote_columns = (*BAR_VALUES, "previous_close", "daily_return")
    quotes_df = (
        series.withColumn(
            "age", datediff(F.max("date").over(unbounded_window()), "date")
        )
        .filter(col("age") <= DAYS_IN_52_WEEKS)
        .groupBy("symbol")
        .agg(
            F.max("date").alias("date"),
            *(max_by(name, "date").alias(name) for name in quote_columns),
            F.max("high").alias("high_52w"),
            F.min("low").alias("low_52w"),
        )
    )
    days_behind = datediff(series.agg(F.max("date")).scalar(), "date").alias(
        "days_behind"
    )
    with_exchange_df = attach_exchange(quotes_df, exchange_map)
    return with_exchange_df.select(
        "symbol", "exchange", *quotes_df.columns[1:], days_behind
    )


def resample(bars: DataFrame, timeframes: tuple[str, ...] = TIMEFRAMES) -> DataFrame:
    """Resample bars to OHLCV candles per symbol and calendar period. Weeks start on Monday."""
    periods = [
        struct(lit(unit).alias("timeframe"), trunc("date", unit).alias("period_start"))
        for unit in timeframes
    ]
    # Repartition by symbol up front so that the aggregation needs no further shuffle.
    return (
        bars.repartition("symbol")
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "timeframe", "period_start")
        .agg(
            expr("min_by(open, if(open IS NULL, NULL, date)) AS open"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr("max_by(close, date) AS close"),
            expr("sum(volume) AS volume"),
            expr("count(*) AS bars"),
        )
    )


def market_breadth(series: DataFrame) -> DataFrame:
    """Count symbols above their 200-bar MA, new yearly highs and lows, and net advances by date."""
    lookback = TRADING_DAYS_PER_YEAR - 1
    tile_size = 32
    preceding_window = date_window().rowsBetween(-tile_size, -1)
    tile_extremes = {
        "tile_high": F.max("close").over(preceding_window),
        "tile_low": F.min("close").over(preceding_window),
    }
    year_extremes = {
        "year_high": greatest(
            *lagged_tile_aggregates("tile_high", tile_size, lookback)
        ),
        "year_low": least(*lagged_tile_aggregates("tile_low", tile_size, lookback)),
    }
    daily_df = (
        with_moving_averages(series.withColumns(tile_extremes))
        .withColumns(year_extremes)
        .groupBy("date")
        .agg(
            expr("count(*) AS symbols"),
            expr("count(ma_200) AS with_ma_200"),
            expr(
                f"count_if(close - ma_200 > {FLOAT_TOLERANCE} * close) AS above_ma_200"
            ),
            expr(f"count_if(bar_no > {lookback} AND close > year_high) AS new_highs"),
            expr(f"count_if(bar_no > {lookback} AND close < year_low) AS new_lows"),
            expr(
                "coalesce(sum(bigint(sign(close - previous_close))), 0) AS net_advances"
            ),
        )
    )
    # The unpartitioned window is safe: there is one row per date, regardless of market size.
    advance_decline_line = F.sum("net_advances").over(Window.orderBy("date"))
    return daily_df.withColumn("advance_decline_line", advance_decline_line)


def equal_weight_index(
    series: DataFrame, exchange_map: DataFrame, base: float = 100
) -> DataFrame:
    """Compute a daily rebalanced equal-weight index per exchange by compounding mean returns."""
    return (
        attach_exchange(series.filter("daily_return IS NOT NULL"), exchange_map)
        .groupBy("exchange", "date")
        .agg(F.count("*").alias("members"), avg("daily_return").alias("mean_return"))
        .withColumn(
            "level",
            base * product(1 + col("mean_return")).over(expanding_window(["exchange"])),
        )
    )


def return_quantiles(
    series: DataFrame,
    exchange_map: DataFrame,
    percentiles: tuple[int, ...] = (1, 5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily return percentiles per exchange and year, within ``1 / accuracy`` in rank.

    There are only a few very large groups, so this uses mergeable sketches instead of sorting.
    """
    quantiles = percentile_approx(
        "daily_return", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantile_exprs = [
        f"quantiles[{i}] AS p{percentile:02}"
        for i, percentile in enumerate(percentiles)
    ]
    return (
        attach_exchange(series.filter("daily_return IS NOT NULL"), exchange_map)
        .groupBy("exchange", year("date").alias("year"))
        .agg(F.count("*").alias("returns"), quantiles.alias("quantiles"))
        .selectExpr("exchange", "year", "returns", *quantile_exprs)
    )
