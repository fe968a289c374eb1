"""Streaming health metrics for incoming snapshots, per landing day and exchange."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from candlelake.functions.dates import utc_date
from candlelake.operators.cleaning import parse_records
from candlelake.operators.snapshots import filter_history_files
from candlelake.schemas import Columns
from candlelake.sources.table import ParquetTable
from candlelake.streaming.runner import for_each_batch

_GROUP_COLUMNS: Columns = {"landing_day": "date", "exchange": "string"}
_METRIC_COLUMNS: Columns = {
    "rows_in": "bigint",
    "rows_rejected": "bigint",
    "newest_date": "date",
}


class HealthTables:
    """The cumulative ``per_file`` metrics table and the ``report`` table aggregated from it.

    Both are bucketed by landing day, so each report bucket derives from one ``per_file`` bucket.
    """

    def __init__(self, spark: SparkSession, path: str):
        per_file_schema = _GROUP_COLUMNS | {"file_id": "bigint"} | _METRIC_COLUMNS
        report_schema = _GROUP_COLUMNS | {"files": "bigint"} | _METRIC_COLUMNS
        self.per_file = ParquetTable(
            spark, f"{path}/per_file", per_file_schema, (*_GROUP_COLUMNS, "file_id")
        )
        self.report = ParquetTable(
            spark, f"{path}/report", report_schema, tuple(_GROUP_COLUMNS)
        )


def track_health(
    records: DataFrame,
    checkpoint: str,
    files: DataFrame,
    tables: HealthTables,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains the report on volume, rejected records and freshness.

    Streaming state holds cumulative metrics per file, so a file that spans micro-batches is counted
    once and replaying a batch is idempotent.
    """
    landed_files = filter_history_files(files).withColumn(
        "landing_day", utc_date("landed_at")
    )
    file_metrics = (
        parse_records(records)
        .groupBy("file_id")
        .agg(
            expr("count(*) AS rows_in"),
            expr("count(reason) AS rows_rejected"),
            expr("max(if(reason IS NULL, date, NULL)) AS newest_date"),
        )
    )

    def write_report(full_day_metrics: DataFrame) -> None:
        tables.report.write(
            full_day_metrics.groupBy(*_GROUP_COLUMNS).agg(
                expr("count(*) AS files"),
                expr("sum(rows_in) AS rows_in"),
                expr("sum(rows_rejected) AS rows_rejected"),
                expr("max(newest_date) AS newest_date"),
            )
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        tables.per_file.upsert(
            batch_df.join(landed_files, "file_id"), then=write_report
        )

    return for_each_batch(file_metrics, upsert_batch, checkpoint, every)
