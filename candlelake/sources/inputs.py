"""Readers for the input tables, each a ``<table>.parquet`` file or folder under a common root."""

from pyspark.sql import DataFrame, SparkSession

from candlelake import schemas

INPUT_TABLES = {
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "raw_bars": schemas.RAW_BARS,
    "stored_bars": schemas.STORED_BARS,
    "symbol_index": schemas.SYMBOL_INDEX,
    "api_requests": schemas.API_REQUESTS,
    "archives": schemas.ARCHIVES,
    "download_runs": schemas.DOWNLOAD_RUNS,
    "download_ledger": schemas.DOWNLOAD_LEDGER,
    "manifests": schemas.MANIFESTS,
    "listing_pages": schemas.LISTING_PAGES,
    "file_inventory": schemas.FILE_INVENTORY,
    "instruments": schemas.INSTRUMENTS,
}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schemas.to_ddl(INPUT_TABLES[table])
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")


def read_inputs(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_input(spark, folder, table) for table in tables]
