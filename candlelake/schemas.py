"""Column names and types of every dataset, so that reads never need schema inference."""

Columns = dict[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


BAR_KEY = ("symbol", "date")
BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_FIELDS = BAR_KEY + BAR_VALUES

INDICATORS = (
    "ma_5",
    "ma_10",
    "ma_20",
    "ma_50",
    "ma_200",
    "ema_12",
    "ema_26",
    "rsi",
    "macd",
    "macd_signal",
    "macd_histogram",
    "bb_upper",
    "bb_lower",
    "bb_middle",
    "volume_ma_10",
    "volume_ratio",
    "price_change",
    "price_change_pct",
    "daily_return",
)

BASE_BARS: Columns = {"symbol": "string", "date": "date"} | dict.fromkeys(
    BAR_VALUES, "double"
)
BARS: Columns = BASE_BARS | {"year": "int"}
ENRICHED_BARS: Columns = BARS | dict.fromkeys(INDICATORS, "double")
STORED_BARS: Columns = {"row_id": "bigint"} | BASE_BARS

# Lineage columns of a bar. Compared in this order with nulls first, the greater value is the newer
# version. Bars from standalone CSV files leave the three archive columns null.
FILE_LINEAGE: Columns = {
    "snapshot_date": "date",
    "archive_landed_at": "timestamp",
    "archive_id": "bigint",
    "path": "string",
}
RECORD_LINEAGE: Columns = FILE_LINEAGE | {"member_no": "int", "line_no": "bigint"}

RAW_FIELDS = ("ticker", "dtyyyymmdd", *BAR_VALUES)
RAW_BARS: Columns = {"file_id": "bigint", "line_no": "bigint"} | dict.fromkeys(
    RAW_FIELDS, "string"
)

SNAPSHOT_FILES: Columns = {
    "file_id": "bigint",
    "path": "string",
    "landed_at": "timestamp",
}

ARCHIVES: Columns = {
    "archive_id": "bigint",
    "path": "string",
    "landed_at": "timestamp",
    "content": "binary",
}

INDEX_KEY = ("symbol", "file_path")
SYMBOL_INDEX: Columns = {
    "symbol": "string",
    "exchange": "string",
    "file_path": "string",
    "member_name": "string",
    "first_date": "date",
    "last_date": "date",
    "record_count": "bigint",
    "last_ingested_at": "timestamp",
}

API_REQUESTS: Columns = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "endpoint": "string",
    "term": "string",
    "start_date": "string",
    "end_date": "string",
    "indicators": "boolean",
    "row_limit": "int",
}

DOWNLOAD_RUNS: Columns = {
    "run_id": "bigint",
    "feed": "string",
    "started_at": "timestamp",
    "date_arg": "string",
    "use_pages": "boolean",
    "etag": "string",
    "last_modified": "string",
    "content_length": "string",
    "fetch_error": "string",
    "archive_id": "bigint",
}

LEDGER_KEY = ("feed", "date_str")
LEDGER_ENTRY: Columns = {
    "url": "string",
    "path": "string",
    "sha256": "string",
    "size": "bigint",
    "last_modified": "string",
    "etag": "string",
    "downloaded_at": "timestamp",
    "status": "string",
    "members_count": "int",
    "note": "string",
}
DOWNLOAD_LEDGER: Columns = dict.fromkeys(LEDGER_KEY, "string") | LEDGER_ENTRY

MANIFESTS: Columns = {
    "manifest_id": "bigint",
    "feed": "string",
    "saved_at": "timestamp",
    "body": "string",
}

LISTING_PAGES: Columns = {
    "page_id": "bigint",
    "feed": "string",
    "fetched_at": "timestamp",
    "url": "string",
    "html": "string",
}

FILE_INVENTORY: Columns = {
    "path": "string",
    "length": "bigint",
    "modified_at": "timestamp",
}

INSTRUMENTS: Columns = {
    "notice_id": "bigint",
    "symbol": "string",
    "kind": "string",
    "published_at": "timestamp",
}
