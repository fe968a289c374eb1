"""Derive labels from named conditions. A condition that evaluates to null does not match."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, expr, when

Rules = Mapping[str, Column | str]


def _label_columns(rules: Rules) -> list[Column]:
    return [
        when(expr(condition) if isinstance(condition, str) else condition, label)
        for label, condition in rules.items()
    ]


def first_matching_label(rules: Rules) -> Column:
    """Return the label of the first matching rule, or null. A rule is a Column or SQL string."""
    return coalesce(*_label_columns(rules))


def all_matching_labels(rules: Rules) -> Column:
    """Return the labels of all matching rules, in order."""
    return array_compact(array(*_label_columns(rules)))


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the names of the fields that differ between two structs, using null-safe equality."""
    return all_matching_labels(
        {name: f"NOT ({left}.{name} <=> {right}.{name})" for name in fields}
    )
