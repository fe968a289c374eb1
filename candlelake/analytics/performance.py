"""Return and risk metrics per symbol. Functions take the result of ``series.as_series``."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    covar_pop,
    desc,
    expr,
    lag,
    lead,
    max_by,
    product,
    stddev_samp,
    struct,
    trunc,
    var_pop,
)

from candlelake.analytics.market import FLOAT_TOLERANCE, TRADING_DAYS_PER_YEAR
from candlelake.functions.windows import (
    date_window,
    expanding_window,
    lagged_tile_aggregates,
    trailing_window,
    unbounded_window,
)
from candlelake.operators.indicators import with_moving_averages
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.ranking import with_row_number
from candlelake.operators.series import as_series, with_year


def crossover_backtest(series: DataFrame) -> DataFrame:
    """Backtest holding a symbol while its 50-bar MA is above its 200-bar MA against buy-and-hold.

    Each bar's signal sets the position held until the next bar. Long-only, with no trading costs.
    """
    return (
        with_moving_averages(series)
        .filter("ma_200 IS NOT NULL")
        .withColumn("held", expr(f"ma_50 - ma_200 > {FLOAT_TOLERANCE} * close"))
        .withColumns(
            {
                "growth": lead("close").over(date_window()) / col("close"),
                "was_held": lag("held", default=False).over(date_window()),
            }
        )
        .filter("growth IS NOT NULL")
        .groupBy("symbol")
        .agg(
            expr("count(*) AS steps"),
            expr("count_if(held) AS held_steps"),
            expr("count_if(held AND NOT was_held) AS trades"),
            (product(expr("if(held, growth, 1)")) - 1).alias("strategy_return"),
            (product("growth") - 1).alias("hold_return"),
        )
    )


def yearly_performance(series: DataFrame) -> DataFrame:
    """Compute return, return rank, annualised volatility and mean turnover per symbol and year."""
    base_price = "min_by(coalesce(previous_close, close), date)"
    yearly_df = (
        with_year(series)
        .groupBy("symbol", "year")
        .agg(
            expr("count(*) AS bars"),
            expr(f"max_by(close, date) / {base_price} - 1 AS total_return"),
            (stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            expr("avg(close * volume) AS mean_turnover"),
        )
    )
    ranked_df = with_row_number(yearly_df, ["year"], [desc("total_return"), "symbol"])
    rank_keys = ["year", "total_return"]
    min_ranks_df = ranked_df.groupBy(*rank_keys).agg(
        expr("int(min(position)) AS return_rank")
    )
    return skew_safe_join(ranked_df, min_ranks_df, *rank_keys).select(
        *yearly_df.columns, "return_rank"
    )


def max_drawdown(series: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates."""
    drawdown = "if(close < peak, struct(close / peak - 1 AS change, date, peak, peak_date), NULL)"
    is_recovered = "date > worst.date AND close >= worst.peak"
    return (
        series.withColumn("peak", F.max("close").over(expanding_window()))
        .withColumn(
            "peak_date",
            F.max(expr("if(close = peak, date, NULL)")).over(expanding_window()),
        )
        .withColumn("worst", F.min(expr(drawdown)).over(unbounded_window()))
        .groupBy("symbol")
        .agg(
            expr("coalesce(-min(worst.change), 0) AS max_drawdown"),
            expr("min(worst.peak_date) AS peak_date"),
            expr("min(worst.date) AS trough_date"),
            expr(f"min(if({is_recovered}, date, NULL)) AS recovery_date"),
        )
    )


def _with_rolling_covariances(df: DataFrame, window_size: int) -> DataFrame:
    """Add ``xx``, ``xy`` and ``yy``: covariances of ``x`` and ``y`` over ``window_size`` bars.

    The trailing window is split into equal tiles, and the result is the within-tile plus the
    between-tile covariance. Only deviations are multiplied, so constant values give exactly 0.
    """
    tile_size = min(
        size
        for size in range(math.isqrt(window_size), window_size + 1)
        if window_size % size == 0
    )
    moments = {name: avg(name) for name in "xy"}
    moments |= {"xx": var_pop("x"), "xy": covar_pop("x", "y"), "yy": var_pop("y")}
    tile_moments = struct(
        *(
            value.over(trailing_window(tile_size)).alias(name)
            for name, value in moments.items()
        )
    )
    tiles = {
        f"_tile_{i}": tile
        for i, tile in enumerate(
            lagged_tile_aggregates("_tile", tile_size, window_size)
        )
    }

    def mean(terms: Iterable[str]) -> str:
        return f"({' + '.join(terms)}) / {len(tiles)}"

    def covariance(a: str, b: str) -> Column:
        deltas_a, deltas_b = (
            [f"({tile}.{v} - _tile.{v})" for tile in tiles] for v in (a, b)
        )
        mean_product = mean(
            f"{left} * {right}" for left, right in zip(deltas_a, deltas_b)
        )
        within_tile = mean(f"{tile}.{a}{b}" for tile in tiles)
        return expr(
            f"{within_tile} + {mean_product} - {mean(deltas_a)} * {mean(deltas_b)}"
        )

    covariances = {a + b: covariance(a, b) for a, b in ("xx", "xy", "yy")}
    tiled_df = df.withColumn("_tile", tile_moments).withColumns(tiles)
    return tiled_df.withColumns(covariances).drop("_tile", *tiles)


def rolling_beta(series: DataFrame, benchmark: str, window_size: int = 60) -> DataFrame:
    """Compute beta and correlation against ``benchmark`` over the last ``window_size`` returns.

    Returns are computed between the dates on which both the symbol and the benchmark have a bar.
    The benchmark has one bar per date, so it is small enough to broadcast.
    """
    bars_df = series.select("symbol", "date", "close")
    is_benchmark = col("symbol") == benchmark
    benchmark_df = bars_df.filter(is_benchmark).selectExpr(
        "date", "close AS market_close"
    )
    market_return = col("market_close") / lag("market_close").over(date_window()) - 1
    aligned_df = as_series(
        bars_df.filter(~is_benchmark).join(broadcast(benchmark_df), "date")
    )
    returns_df = aligned_df.withColumns({"x": market_return, "y": col("daily_return")})
    metric_exprs = (
        "try_divide(xy, xx) AS beta",
        "try_divide(xy, sqrt(xx * yy)) AS correlation",
    )
    full_windows_df = _with_rolling_covariances(returns_df, window_size).filter(
        col("bar_no") > window_size
    )
    return full_windows_df.selectExpr("symbol", "date", *metric_exprs)


def momentum_quintiles(series: DataFrame, months: int = 6) -> DataFrame:
    """Bucket symbols into monthly quintiles by trailing return and average next month's return."""

    def close_at_offset(offset: int) -> Column:
        month_window = Window.partitionBy("symbol").orderBy("month_no")
        return F.max("close").over(month_window.rangeBetween(offset, offset))

    monthly_df = (
        series.groupBy("symbol", trunc("date", "month").alias("month"))
        .agg(max_by("close", "date").alias("close"))
        .withColumn("month_no", expr("12 * year(month) + month(month)"))
        .select(
            "symbol",
            "month",
            (col("close") / close_at_offset(-months) - 1).alias("momentum"),
            (close_at_offset(1) / col("close") - 1).alias("next_return"),
        )
        .filter("momentum IS NOT NULL")
    )
    return (
        with_row_number(monthly_df, ["month"], ["momentum", "symbol"])
        .groupBy(
            "month", expr("int(5 * (position - 1) div group_size) + 1 AS quintile")
        )
        .agg(
            expr("count(*) AS symbols"),
            expr("avg(momentum) AS mean_momentum"),
            expr("avg(next_return) AS mean_next_return"),
        )
    )
