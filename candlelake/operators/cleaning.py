"""Parse text records into typed bars, rejecting invalid records without failing the whole file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, trim

from candlelake.functions.csv import HEADER_ALIASES
from candlelake.functions.dates import parse_compact_date
from candlelake.functions.evaluation import projection_barrier
from candlelake.functions.labels import first_matching_label
from candlelake.functions.numbers import parse_decimal
from candlelake.functions.text import normalize_symbol
from candlelake.operators.series import with_year
from candlelake.schemas import BAR_FIELDS

# Rejection reasons and their conditions, in evaluation order.
REJECTION_RULES = {
    "no_symbol": "symbol IS NULL",
    "bad_date": "bad_date",
    "no_date": "date IS NULL",
    "no_close": "close IS NULL",
    "close_not_positive": "close <= 0",
    "no_volume": "volume IS NULL",
    "negative_volume": "volume < 0",
}


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the seven text fields of each record into typed columns; invalid values become null.

    Fields may use the source feeds' names or the canonical ones, and other columns pass through.
    ``bad_date`` flags a date that is present but unparseable. ``reason`` is null for a valid bar.
    """
    records = records.withColumnsRenamed(HEADER_ALIASES)
    passthrough_cols = [name for name in records.columns if name not in BAR_FIELDS]
    validated_cols = projection_barrier(
        normalize_symbol("symbol").alias("symbol"),
        parse_compact_date(trim("date")).alias("date"),
        parse_decimal("close").alias("close"),
        parse_decimal("volume").alias("volume"),
        expr("coalesce(trim(date) != '', false) AS has_date"),
    )
    unvalidated_cols = ("open", "high", "low")
    return (
        records.select(*passthrough_cols, *unvalidated_cols, validated_cols)
        .withColumns({name: parse_decimal(name) for name in unvalidated_cols})
        .select(
            *passthrough_cols,
            *BAR_FIELDS,
            expr("has_date AND date IS NULL AS bad_date")
        )
        .withColumn("reason", first_matching_label(REJECTION_RULES))
    )


def filter_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return parsed_df.filter("reason IS NULL").drop("reason", "bad_date")


def clean_bars(records: DataFrame) -> DataFrame:
    """Return typed, valid bars with their year. Duplicates are kept and prices are not rescaled."""
    return with_year(filter_accepted_records(parse_records(records)))


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that ``clean_bars`` drops, unchanged, with the first matching reason."""
    parsed_df = parse_records(records.withColumn("original", struct(*records.columns)))
    return parsed_df.filter("reason IS NOT NULL").select("original.*", "reason")
