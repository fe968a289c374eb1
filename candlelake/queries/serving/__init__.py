"""Batch processing of the API request table."""

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import search
from candlelake.plans.lake import bar_table, write_enriched
from candlelake.queries.common import stored_bars
from candlelake.schemas import ENRICHED_BARS
from candlelake.sources.inputs import read_input, read_inputs
from candlelake.sources.table import ParquetTable
from candlelake.workspace import pin, create_scratch_folder


def _read_requests_and_index(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_inputs(spark, folder, "api_requests", "symbol_index")


def _write_lake(spark: SparkSession, folder: str) -> ParquetTable:
    table = bar_table(spark, create_scratch_folder(spark, "enriched"), ENRICHED_BARS)
    row_count = read_input(spark, folder, "stored_bars").count()
    write_enriched(table, stored_bars(spark, folder), row_count)
    return table


def search_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """For each search, return the first 20 catalog entries whose symbol contains the term."""
    return search.answer_search_requests(*_read_requests_and_index(spark, folder))
