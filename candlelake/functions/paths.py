"""Extract metadata from file paths and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_substr,
    replace,
    substring_index,
    try_element_at,
    upper,
    url_decode,
    when,
)

from candlelake.functions.dates import parse_day_first_date

# File name substrings that mark a CSV file as holding price history rather than a single day.
HISTORY_MARKERS = ("Upto", "Historical", "historical")
HISTORY_GLOB = f"*{{{','.join(HISTORY_MARKERS)}}}*.csv"
SNAPSHOT_DATE = r"Upto([0-9]{2}\.[0-9]{2}\.[0-9]{4})"

# Matches the ".parquet" extension case-insensitively.
PARQUET_GLOB = "*.[pP][aA][rR][qQ][uU][eE][tT]"

# Exchange codes in file names, in order of precedence.
FILE_EXCHANGES = ("HSX", "HNX", "UPCOM")
UNKNOWN_EXCHANGE = "UNKNOWN"


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def is_history_file(path: Column | str) -> Column:
    """Check whether the file name, ignoring parent directories, marks a history snapshot."""
    name = file_name(path)
    return name.endswith(".csv") & name.rlike("|".join(HISTORY_MARKERS))


def exchange_from_filename(path: Column | str) -> Column:
    """Return the first exchange code that matches the file name, ignoring case, or ``UNKNOWN``."""
    name = upper(file_name(path))
    matches = [when(name.contains(code), code) for code in FILE_EXCHANGES]
    return coalesce(*matches, lit(UNKNOWN_EXCHANGE))


def snapshot_date(path: Column | str) -> Column:
    """Parse the first ``UptoDD.MM.YYYY`` in the file name; return null if missing or invalid."""
    date_str = regexp_extract(file_name(path), SNAPSHOT_DATE, 1)
    return parse_day_first_date(replace(date_str, lit(".")))


def partition_value(path: Column | str, key: str) -> Column:
    """Return the undecoded value of the path's last ``key=value`` segment, or null if missing."""
    values = regexp_extract_all(path, lit(rf"(?:\A|/)\Q{key}\E=([^/=]*)"))
    return try_element_at(values, lit(-1))


def partition_year(path: Column | str) -> Column:
    """Return the last ``year=`` value as an integer, or null unless it is one to four digits."""
    return regexp_substr(partition_value(path, "year"), lit(r"\A[0-9]{1,4}\z")).cast(
        "int"
    )


def is_data_file(path: Column | str) -> Column:
    """Check whether the file name ends in ``.parquet``, ignoring case, and is not a dotfile."""
    name = file_name(path)
    return name.rlike(r"(?i)\.parquet\z") & ~name.startswith(".")


def is_hidden(path: Column | str) -> Column:
    """Check whether Spark's readers skip a relative path as hidden, like ``_temporary``."""
    return regexp_like(path, lit(r"(\A|/)(\.|_[^/=]*+(/|\z))"))


def partition_path(symbol: Column | str, year: Column | str) -> Column:
    """Build the catalog's logical symbol-year path, independent of the lake's physical layout."""
    return concat(lit("symbol="), symbol, lit("/year="), year)


def url_file_name(url: Column | str) -> Column:
    """Return the last segment of a URL's path, without query or fragment (RFC 3986, appendix B)."""
    return file_name(regexp_extract(url, r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)", 1))


def decode_file_uri(uri: Column | str) -> Column:
    """Percent-decode a URI from Spark's file metadata, treating plus signs as literal."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
