"""Prevent the optimizer from inlining and re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def projection_barrier(*columns: Column | str) -> Column:
    """Project ``columns`` through a generator to block predicate pushdown.

    Spark inlines a projection's expressions into every filter that it pushes through it, so a
    parsed field that is tested twice would be parsed three times. Filters on a generator's output
    are not pushed down, and this generator yields exactly one row per input row.
    """
    return inline(array(struct(*columns)))
