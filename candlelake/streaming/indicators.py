"""Compute indicators incrementally over an append-only stream of bars.

Each symbol keeps a few running sums and its latest closes as state, so batch cost is independent
of history length. Appended bars are final; feeds with corrections go through the lake.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlelake.functions.arrays import (
    discounted_sums,
    sliding_windows,
    span_decay,
    ewm_weight_sums,
)
from candlelake.operators.indicators import EMA_SPANS, RSI_WINDOW, SIGNAL_SPAN
from candlelake.operators.series import keep_valid_bars
from candlelake.schemas import Columns, to_ddl
from candlelake.session import get_task_count
from candlelake.streaming.runner import start

MA_WINDOW_BARS = 20

# Number of rows a task buffers for map-side deduplication before the shuffle.
COMBINE_ROWS = 1_000_000

_VALUE_COLUMNS: Columns = dict.fromkeys(
    ("close", "ma_20", "ema_12", "ema_26", "macd", "macd_signal", "rsi14"), "double"
)
RUNNING_INDICATORS: Columns = {"symbol": "string", "date": "date"} | _VALUE_COLUMNS

APPENDED, REFUSED = "appended", "refused"

_RUNNING_SUM_NAMES = ("fast", "slow", "signal", "gain", "move")
_STATE_SCHEMA = (
    "last_day int, bars bigint, recent_closes array<double>, sums array<double>"
)
_INITIAL_STATE = (-np.inf, 0, [], [0.0] * len(_RUNNING_SUM_NAMES))


def _get_latest_writes(chunks: list[pd.DataFrame]) -> pd.DataFrame:
    return (
        pd.concat(chunks)
        .sort_values("row_id")
        .drop_duplicates(["symbol", "day"], keep="last")
    )


def _deduplicate_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate within a partition, since Spark disallows aggregation before a stateful function."""
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        row_count += len(chunk)
        if row_count >= COMBINE_ROWS:
            yield _get_latest_writes(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield _get_latest_writes(buffer)


def pre_deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Drop most duplicates per ``symbol`` and ``day`` in each batch, keeping the highest ``row_id``.

    Rows are deduplicated within each input task, then again after a shuffle by symbol and day. This
    bounds a symbol's group by its number of days, regardless of how many tasks read that symbol.
    """
    locally_deduplicated = bars.mapInPandas(_deduplicate_partition, bars.schema)
    repartitioned = locally_deduplicated.repartition(
        get_task_count(bars.sparkSession), "symbol", "day"
    )
    return repartitioned.mapInPandas(_deduplicate_partition, bars.schema)


def _update_indicator_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    last_day, bar_count, recent_closes, previous_sums = (
        state.get if state.exists else _INITIAL_STATE
    )
    sums = dict(zip(_RUNNING_SUM_NAMES, previous_sums))
    # Deduplicate incrementally to limit memory to one chunk plus one bar per day.
    bars = _get_latest_writes([next(chunks)])
    for chunk in chunks:
        bars = _get_latest_writes([bars, chunk])
    late_bars = bars[bars["day"] <= last_day]
    new_bars = bars[bars["day"] > last_day].sort_values("day")
    if len(late_bars):
        yield late_bars.reindex(columns=["symbol", "day", *_VALUE_COLUMNS]).assign(
            outcome=REFUSED
        )
    if new_bars.empty:
        return

    days = new_bars["day"].to_numpy()
    closes = new_bars["close"].to_numpy()
    batch_positions = np.arange(1, len(closes) + 1)
    bar_numbers = bar_count + batch_positions

    def update_running_sum(name: str, values: np.ndarray, decay: float) -> np.ndarray:
        running_sums = (
            discounted_sums(values, batch_positions, decay)
            + sums[name] * decay**batch_positions
        )
        sums[name] = float(running_sums[-1])
        return running_sums

    def update_ema(name: str, values: np.ndarray, span: int) -> np.ndarray:
        decay = span_decay(span)
        return update_running_sum(name, values, decay) / ewm_weight_sums(
            bar_numbers, decay
        )

    fast_ema = update_ema("fast", closes, EMA_SPANS[0])
    slow_ema = update_ema("slow", closes, EMA_SPANS[1])
    macd_signal = update_ema("signal", fast_ema - slow_ema, SIGNAL_SPAN)
    changes = np.diff(closes, prepend=recent_closes[-1] if recent_closes else closes[0])
    gain_sums = update_running_sum("gain", np.maximum(changes, 0), 1 - 1 / RSI_WINDOW)
    abs_change_sums = update_running_sum("move", np.abs(changes), 1 - 1 / RSI_WINDOW)
    # NaN represents null here: it pads incomplete windows and marks the RSI of a flat series.
    close_history = np.concatenate([recent_closes, closes])
    moving_avg = sliding_windows(close_history, MA_WINDOW_BARS)[
        len(recent_closes) :
    ].mean(axis=1)
    rsi = 100 * (gain_sums / np.where(abs_change_sums > 0, abs_change_sums, np.nan))

    recent_closes = close_history[1 - MA_WINDOW_BARS :].tolist()
    state.update(
        (int(days[-1]), int(bar_numbers[-1]), recent_closes, list(sums.values()))
    )
    values = (
        closes,
        moving_avg,
        fast_ema,
        slow_ema,
        fast_ema - slow_ema,
        macd_signal,
        rsi,
    )
    yield pd.DataFrame(
        dict(zip(_VALUE_COLUMNS, values), symbol=key[0], day=days, outcome=APPENDED)
    )


def extend_indicators(
    stored: DataFrame, checkpoint: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Append each valid bar of a stream, with its indicators, to the Parquet table ``target``.

    Within a micro-batch, the latest write per symbol and date is kept. Late bars, dated at or before
    their symbol's last appended bar, go to the ``refused`` partition in the same commit. Use
    ``read_bars_by_outcome`` to read either partition.
    """
    bars = keep_valid_bars(stored).selectExpr(
        "symbol", "unix_date(date) AS day", "row_id", "close"
    )
    output_schema = to_ddl(
        {"symbol": "string", "day": "int"} | _VALUE_COLUMNS | {"outcome": "string"}
    )
    indicators = (
        pre_deduplicate_bars(bars)
        .groupBy("symbol")
        .applyInPandasWithState(
            _update_indicator_state,
            output_schema,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "symbol", "date_from_unix_date(day) AS date", *_VALUE_COLUMNS, "outcome"
        )
    )
    writer = (
        indicators.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", target)
    )
    return start(stored.sparkSession, writer, checkpoint, every)


def read_bars_by_outcome(
    spark: SparkSession, target: str, outcome: str = APPENDED
) -> DataFrame:
    """Read the bars with the given ``outcome``. Refused (late) bars have a close but no indicators."""
    df = spark.read.schema(to_ddl(RUNNING_INDICATORS | {"outcome": "string"})).parquet(
        target
    )
    return df.where(df["outcome"] == outcome).drop("outcome")
