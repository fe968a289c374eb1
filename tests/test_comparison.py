"""Verify that assert_same_rows detects mismatches, since other tests rely on it."""

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows

EXPECTED = pa.table({"key": ["a", "b"], "value": [0.0, 2.0]})


def test_ignores_row_order_and_float_rounding_error():
    assert_same_rows(pa.table({"key": ["b", "a"], "value": [2 + 1e-13, 0.0]}), EXPECTED)


@pytest.mark.parametrize(
    "columns",
    [
        {"key": ["a", "c"], "value": [0.0, 2.0]},
        {"key": ["a", "b"], "value": [0.0, 2.000001]},
        {"key": ["a", "b"], "value": [None, 2.0]},
        {"key": ["a", "b"], "value": [float("nan"), 2.0]},
        {"key": ["a", "b"], "value": [0, 2]},
        {"key": ["a", "b", "b"], "value": [0.0, 2.0, 2.0]},
        {"name": ["a", "b"], "value": [0.0, 2.0]},
    ],
)
def test_fails_on_value_schema_or_row_count_mismatch(columns):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(columns), EXPECTED)
