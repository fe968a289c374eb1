"""Build the ledger's change history by replaying runs in order.

Replay is a sequential fold per feed and date. To keep a heavily retried date from causing a
straggler task, runs are split into small chunks that are folded in parallel, each from an estimated
starting entry. The estimates are then updated from the results until they converge. After ``n``
iterations the first ``n`` chunks are guaranteed correct, and because any actual fetch overwrites
the previous state, two or three iterations are usually enough. Dates with a single chunk need no
second pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    inline,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from candlelake.operators import ledger as rules
from candlelake.operators.ranking import with_row_number
from candlelake.schemas import LEDGER_ENTRY, LEDGER_KEY, to_ddl
from candlelake.workspace import iterate_until_converged

RUNS_PER_CHUNK = 256

_CHUNK_KEY = [*LEDGER_KEY, "chunk"]
_ENTRY_TYPE = f"struct<{to_ddl(LEDGER_ENTRY)}, file_exists boolean>"
_STEPS_TYPE = (
    f"array<struct<step bigint, run_id bigint, reason string, entry {_ENTRY_TYPE}>>"
)


def _replay_chunks(chunks: DataFrame) -> DataFrame:
    """Apply each chunk's ``runs`` to its ``start`` entry, returning one row per run."""

    def apply_run(steps: Column, run: Column) -> Column:
        previous_entry = coalesce(try_element_at(steps, lit(-1))["entry"], "start")
        reason = rules.download_decision(run["remote"], previous_entry)
        step = struct(
            run["step"].alias("step"),
            run["run_id"].alias("run_id"),
            reason.alias("reason"),
            rules.next_ledger_entry(reason, previous_entry, run["fetched"]).alias(
                "entry"
            ),
        )
        return concat(steps, array(step))

    return chunks.select(
        *_CHUNK_KEY, inline(aggregate("runs", array().cast(_STEPS_TYPE), apply_run))
    )


def _propagate_chunk_starts(chunks: DataFrame) -> DataFrame:
    """Set each chunk's ``start`` to the last preceding fetch and flag changes in ``moved``."""
    fetch_step = when(~col("reason").isin(*rules.SKIP_REASONS), col("step"))
    prior_chunks = Window.partitionBy(*LEDGER_KEY).orderBy("chunk")
    prior_chunks = prior_chunks.rowsBetween(Window.unboundedPreceding, -1)
    last_fetches = (
        _replay_chunks(chunks)
        .groupBy(*_CHUNK_KEY)
        .agg(max_by("entry", fetch_step).alias("entry"))
        .select(
            *_CHUNK_KEY,
            last("entry", ignorenulls=True).over(prior_chunks).alias("last_fetch"),
        )
    )
    new_start = coalesce("last_fetch", "recorded")
    updated_cols = {"start": new_start, "moved": ~new_start.eqNullSafe(col("start"))}
    return (
        chunks.join(last_fetches, _CHUNK_KEY)
        .withColumns(updated_cols)
        .drop("last_fetch")
    )


def replay_runs(
    runs: DataFrame,
    ledger: DataFrame,
    pages: DataFrame,
    inventory: DataFrame,
    archives: DataFrame,
    chunk_runs: int = RUNS_PER_CHUNK,
) -> DataFrame:
    """Return one row per dated run with its ``step``, decision ``reason`` and resulting entry."""
    order_cols = ("started_at", "run_id")
    resolved_runs = rules.resolve_sources(rules.filter_dated_runs(runs), pages)
    attempts = rules.with_fetch_results(resolved_runs, archives).select(
        *LEDGER_KEY, *order_cols, rules.remote_validators().alias("remote"), "fetched"
    )
    run_struct = struct(col("position").alias("step"), "run_id", "remote", "fetched")
    chunks = (
        with_row_number(attempts, LEDGER_KEY, order_cols)
        .groupBy(*LEDGER_KEY, floor((col("position") - 1) / chunk_runs).alias("chunk"))
        .agg(sort_array(collect_list(run_struct)).alias("runs"))
        .join(rules.get_recorded_entries(ledger, inventory), list(LEDGER_KEY), "left")
        .withColumns({"start": col("recorded"), "moved": expr("chunk > 0")})
    )
    chunks = iterate_until_converged(
        chunks, _propagate_chunk_starts, lambda df: df.filter("moved").isEmpty()
    )
    entry_cols = [f"entry.{name}" for name in LEDGER_ENTRY]
    return _replay_chunks(chunks).selectExpr(
        "run_id", *LEDGER_KEY, "int(step) AS step", "reason", *entry_cols
    )
