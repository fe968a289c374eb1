"""Split and join individual CSV lines.

Spark's CSV reader maps columns by position and needs one schema for all files. Feeds reorder
and add columns from file to file, so lines are split here and mapped by name afterwards.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)

from candlelake.functions.text import strip

# Maps feed header names to canonical column names where they differ.
HEADER_ALIASES = {"ticker": "symbol", "dtyyyymmdd": "date"}

# Possessive quantifiers keep matching linear and free of recursion on very long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_FIELD_OR_OPEN_QUOTE = rf'(?:"{_QUOTED_TEXT}"?)?[^,]*+'


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)\z'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_csv(line: Column) -> Column:
    """Split a line into fields. Fields may be double-quoted, with inner quotes doubled."""
    tokens = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_OR_OPEN_QUOTE})")
    )
    return when(line.contains('"'), transform(tokens, _unquote)).otherwise(
        split(line, ",")
    )


def has_open_quote(line: Column) -> Column:
    """Check whether the line ends with an unterminated quoted field."""
    return line.contains('"') & ~line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def join_csv(*columns: str) -> Column:
    """Join string columns into a CSV line. Records never span lines, so line breaks become tabs."""
    values = [coalesce(name, lit("")) for name in columns]
    escaped = concat_ws(
        '","', *(replace(value, lit('"'), lit('""')) for value in values)
    )
    quoted = translate(format_string('"%s"', escaped), "\r\n", "\t\t")
    needs_no_quoting = concat(*values).rlike(r'\A[^",\r\n]*+\z')
    return when(needs_no_quoting, concat_ws(",", *values)).otherwise(quoted)


def normalize_header(name: Column) -> Column:
    """Strip and lower-case a column name, drop its angle brackets and apply the aliases."""
    cleaned = translate(lower(strip(name)), "<>", "")
    renamed = [
        when(cleaned == alias, canonical) for alias, canonical in HEADER_ALIASES.items()
    ]
    return coalesce(*renamed, cleaned)
