"""Unions, de-duplication and upserts of keyed rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping repeats; a column that a frame lacks is null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """The last whole row per key by ``order`` (nulls first), plus any named aggregates.

    This is an aggregation rather than a window: every task reduces its share of a key before the
    shuffle, so a key with any number of copies is harmless.
    """
    others = [name for name in rows.columns if name not in (*keys, *order)]
    last = F.max(struct(*order, *others)).alias("last")
    named = [column.alias(name) for name, column in aggregates.items()]
    return rows.groupBy(*keys).agg(last, *named).select(*keys, "last.*", *aggregates)


def keep_max_by(
    rows: DataFrame, keys: Sequence[str], order: str, **aggregates: Column
) -> DataFrame:
    """Like ``keep_last`` for one numeric ``order`` column that is unique within a key.

    All values then come from one row even if they are picked column by column, which makes this a
    hash aggregation from which unused columns are pruned.
    """
    values = [
        max_by(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    named = [column.alias(name) for name, column in aggregates.items()]
    return rows.groupBy(*keys).agg(*values, *named)


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New rows wholly replace old rows of the same key, nulls included; the others stay."""
    return old.join(new, list(keys), "left_anti").unionByName(new).select(*old.columns)
