"""Strict date parsing, and UTC conversions that ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    timestamp_add,
    translate,
    unix_micros,
    when,
)


def parse_compact_date(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a valid ``YYYYMMDD`` date in year 1 or later."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text).try_cast("date")


def parse_day_first_date(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a valid ``DDMMYYYY`` date."""
    return parse_compact_date(regexp_replace(text, r"\A(..)(..)(....)\z", "$3$2$1"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format."""
    matched = regexp_substr(text, lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    return matched.try_cast("date")


def format_compact_date(date: Column) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return replace(date.cast("string"), lit("-"))


def to_day_first(date_str: Column | str) -> Column:
    """Convert ``YYYYMMDD`` to ``DDMMYYYY``, the format that feeds use in file names."""
    return regexp_replace(date_str, r"\A(....)(..)(..)\z", "$3$2$1")


def _to_utc_ntz(timestamp: Column | str) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with microsecond precision and no zone suffix."""
    return translate(_to_utc_ntz(timestamp).cast("string"), " ", "T")


def parse_utc(text: Column | str) -> Column:
    """Parse an ISO 8601 string without a zone as a UTC timestamp; return null otherwise."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
    return concat(regexp_substr(text, lit(pattern)), lit("Z")).try_cast("timestamp")
