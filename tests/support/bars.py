"""Test helpers for building and inspecting small bar DataFrames and data directories."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlelake.schemas import BASE_BARS, to_ddl
from tests.support.awkward import make_dates


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a local DataFrame via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def bars(spark: SparkSession, first: dt.date = make_dates(1)[0], **closes) -> DataFrame:
    """Create bars on consecutive days from ``first``, with the given close prices per symbol."""
    rows = [
        (symbol, day, 10.0, 99.0, 1.0, float(close), 100.0)
        for symbol, series in closes.items()
        for day, close in zip(make_dates(len(series), first), series)
    ]
    return make_df(spark, to_ddl(BASE_BARS), rows)


def write_file(folder: Path, name: str, content: str | bytes) -> Path:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def list_data_files(folder: Path | str, pattern: str = "**") -> set[Path]:
    """Return the Parquet file paths. Names are unique, so an unchanged set means no rewrites."""
    return set(Path(folder).glob(f"{pattern}/*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metric(df: DataFrame, name: str) -> int:
    """Return a file scan metric. ``df`` must have been collected and must not need a shuffle."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(name).value()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_columns).orderBy(*selected_columns).collect()
    ]
