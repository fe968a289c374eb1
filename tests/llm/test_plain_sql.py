"""Tests that corpus queries expressible in SQL match their reference SQL run in DuckDB."""

import duckdb
import pytest

from candlelake.llm import queries
from tests.support.compare import assert_same_rows

SQL_QUERY_CASES = {
    "documents": (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    "embeddings": (queries.top_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
}


@pytest.mark.parametrize("table", SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, data_folder, table):
    query, reference_sql = SQL_QUERY_CASES[table]
    folder = data_folder / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(reference_sql).to_arrow_table()
    assert len(expected)
    assert_same_rows(query(spark, str(folder)), expected)
