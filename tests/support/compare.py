"""Order-independent comparison of query results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
):
    """Assert that column names, types, nulls and values match, ignoring row order.

    Floats are compared within RELATIVE_TOLERANCE, scaled by the largest of the expected
    magnitude, the row's close price (if present) and 1.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        assert all(set(row) >= set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    elif isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    actual, expected = _sort_table(actual), _sort_table(expected)
    scale = 1.0
    if "close" in expected.column_names and pa.types.is_floating(
        expected["close"].type
    ):
        scale = np.maximum(expected["close"].fill_null(1).to_numpy(), 1)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(expected_col.type):
            x, y = (
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
            )
            matches = np.abs(x - y) <= RELATIVE_TOLERANCE * np.maximum(np.abs(y), scale)
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    x == y
                    for x, y in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
