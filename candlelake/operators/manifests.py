"""JSON manifests: a feed's ledger as one object keyed by date."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)

from candlelake.functions.dates import format_utc, parse_utc
from candlelake.functions.labels import differing_fields, first_matching_label
from candlelake.operators.keyed import keep_last
from candlelake.schemas import LEDGER_ENTRY, LEDGER_KEY, to_ddl

_INTEGER_FIELDS = ("size", "members_count")
_TEXT_COLUMNS = ("date_str", "feed", *LEDGER_ENTRY)
_RAW_ENTRY_SCHEMA = pa.schema(
    {"manifest_id": pa.int64()} | dict.fromkeys(_TEXT_COLUMNS, pa.string())
)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")


def _as_text(value: object, expected_type: type) -> bytes | None:
    """Encode the value as UTF-8, or return None for a type mismatch or invalid Unicode."""
    try:
        return str(value).encode() if type(value) is expected_type else None
    except UnicodeEncodeError:
        return None


def _parse_entries(body: str) -> Iterator[dict]:
    try:
        document = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return
    for key, entry in document.items() if isinstance(document, dict) else ():
        if isinstance(entry, dict):
            yield {"date_str": key.encode(errors="replace")} | {
                name: _as_text(entry.get(name), int if name in _INTEGER_FIELDS else str)
                for name in LEDGER_ENTRY
            }


def _parse_manifest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"manifest_id": manifest["manifest_id"], "feed": manifest["feed"], **entry}
            for manifest in batch.to_pylist()
            for entry in _parse_entries(manifest["body"])
        ]
        yield pa.RecordBatch.from_pylist(rows, _RAW_ENTRY_SCHEMA)


def import_manifests(manifests: DataFrame) -> DataFrame:
    """Parse manifests into one typed ledger row per manifest entry.

    A body that is not a single valid JSON object is treated as empty, and a field of the wrong
    type becomes null. Spark's ``from_json`` detects neither case: it accepts trailing text and
    coerces numbers to strings. The JSON is therefore validated in Python and cast in Spark.
    """
    schema = to_ddl({"manifest_id": "bigint"} | dict.fromkeys(_TEXT_COLUMNS, "string"))
    integer_casts = {
        name: col(name).try_cast(LEDGER_ENTRY[name]) for name in _INTEGER_FIELDS
    }
    return (
        manifests.select("manifest_id", "feed", "body")
        .filter("body IS NOT NULL")
        .mapInArrow(_parse_manifest_batches, schema)
        .withColumns({"downloaded_at": parse_utc("downloaded_at"), **integer_casts})
    )


def export_manifests(ledger: DataFrame) -> DataFrame:
    """Serialize the ledger to one JSON document per feed.

    A document has one entry per date, so its size is bounded by the number of dates.
    """
    entry = struct("date_str", struct(*LEDGER_ENTRY))
    entries = map_from_entries(sort_array(collect_list(entry)))
    return (
        ledger.withColumn("downloaded_at", format_utc("downloaded_at"))
        .groupBy("feed")
        .agg(
            count("*").alias("entries"),
            F.min("date_str").alias("first_date_str"),
            F.max("date_str").alias("last_date_str"),
            to_json(entries, {"ignoreNullFields": "false"}).alias("document"),
        )
    )


def detect_manifest_drift(manifests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each feed's latest manifest with the ledger and return the mismatches by date."""
    versions = manifests.select("feed", "saved_at", "manifest_id")
    latest_ids = keep_last(versions, ["feed"], ["saved_at", "manifest_id"]).select(
        "manifest_id"
    )
    manifest_entries = import_manifests(
        manifests.join(latest_ids, "manifest_id", "left_semi")
    )
    entry = struct(*LEDGER_ENTRY)
    state_conditions = {
        "only_manifest": "in_ledger IS NULL",
        "only_ledger": "in_manifest IS NULL",
        "differs": "in_manifest != in_ledger",
    }
    mismatched_fields = differing_fields("in_manifest", "in_ledger", LEDGER_ENTRY)
    fields = when(col("state") == "differs", mismatched_fields).otherwise(array())
    return (
        manifest_entries.select(*LEDGER_KEY, entry.alias("in_manifest"))
        .join(
            ledger.select(*LEDGER_KEY, entry.alias("in_ledger")),
            list(LEDGER_KEY),
            "full",
        )
        .withColumn("state", first_matching_label(state_conditions))
        .filter("state IS NOT NULL")
        .select(*LEDGER_KEY, "state", fields.alias("fields"))
    )
