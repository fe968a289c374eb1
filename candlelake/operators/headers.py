"""Map CSV fields to bar columns using the column names in each file's header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
)

from candlelake.functions.csv import has_open_quote, normalize_header, split_csv
from candlelake.schemas import BAR_FIELDS


def describe_headers(files: DataFrame) -> DataFrame:
    """Parse ``header`` and add ``column_names``, ``missing``, ``extra`` and ``usable``.

    Also adds ``layout``, the field positions used by ``parse_csv_fields``, so that headers are not
    re-parsed for every record.
    """
    required = lit(list(BAR_FIELDS))
    names = col("column_names")
    positions = transform(
        required, lambda name: array_position(names, name).cast("int") - 1
    )
    indexed_names = transform(
        names, lambda name, i: struct(name.alias("name"), i.alias("at"))
    )
    layout = struct(
        size(names).alias("width"),
        positions.alias("at"),
        F.filter(indexed_names, lambda column: ~column["name"].isin(*BAR_FIELDS)).alias(
            "extra"
        ),
    )
    return (
        files.withColumn(
            "column_names", transform(split_csv(col("header")), normalize_header)
        )
        .withColumns({"missing": array_except(required, names), "layout": layout})
        .withColumns(
            {"extra": col("layout.extra.name"), "usable": expr("size(missing) <=> 0")}
        )
    )


def parse_csv_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` and ``layout`` with the seven string fields, ``extras`` and ``malformed``.

    A line is malformed if it has an unclosed quote or its field count differs from the header's;
    all its fields are then null. Empty fields also become null, except in ``extras``.
    """
    line = col("line")
    passthrough_cols = [
        name for name in lines.columns if name not in ("line", "layout")
    ]
    field_exprs = [
        f"nullif(get(fields, layout.at[{index}]), '') AS {name}"
        for index, name in enumerate(BAR_FIELDS)
    ]
    extras = "transform(layout.extra, extra -> struct(extra.name, get(fields, extra.at) AS value))"
    return (
        lines.withColumn("split_line", when(~has_open_quote(line), split_csv(line)))
        .withColumn(
            "fields", expr("if(size(split_line) = layout.width, split_line, NULL)")
        )
        .selectExpr(
            *passthrough_cols,
            *field_exprs,
            f"if(fields IS NULL, NULL, {extras}) AS extras",
            "fields IS NULL AS malformed",
        )
    )
