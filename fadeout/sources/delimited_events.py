"""Parse events from delimited text."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_csv, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from fadeout.schema import EVENT_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA
from fadeout.sources.parsed import (
    BAD_NUMBER,
    WRONG_FIELD_COUNT,
    to_parsed_frame,
    with_column_evaluated_once,
)

# A cast alone would also accept surrounding whitespace, "NaN", "Infinity" and Java numeric suffixes.
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def parse_header_layout(header: str, delimiter: str = ",") -> list[str]:
    """Map header fields to log columns by log or raw name. Unknown and duplicate fields get placeholders."""
    column_by_name = {
        name: column
        for column, raw_name, _ in EVENT_FIELDS
        for name in (column, raw_name)
    }
    layout = []
    for index, name in enumerate(next(csv.reader([header], delimiter=delimiter))):
        should_include = name in column_by_name and column_by_name[name] not in layout
        layout.append(column_by_name[name] if should_include else f"_ignored_{index}")
    return layout


def parse_delimited_lines(
    lines_df: DataFrame, delimiter: str = ",", layout: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Parse the delimited text in the ``body`` column (see :mod:`fadeout.sources.parsed` for the output).

    Fields may be double-quoted, with embedded quotes escaped by doubling; backslashes are literal.
    Empty fields become null and other values are not trimmed. Header rows must be removed beforehand.
    ``layout`` lists the field names in order; columns missing from it are set to null.
    """
    schema = ", ".join(f"{name} string" for name in (*layout, "_unparsed"))
    options = {
        "sep": delimiter,
        "escape": '"',
        "columnNameOfCorruptRecord": "_unparsed",
    }
    decoded_df = with_column_evaluated_once(
        lines_df, "_text", from_csv("body", schema, options)
    )
    has_bad_number = " OR ".join(
        f"(_text.{field.name} IS NOT NULL AND {_safe_cast_sql(field)} IS NULL)"
        for field in EVENT_SCHEMA
        if field.dataType != StringType() and field.name in layout
    )
    has_wrong_field_count = "_text._unparsed IS NOT NULL OR body = ''"
    parse_error = when(expr(has_wrong_field_count), WRONG_FIELD_COUNT).when(
        expr(has_bad_number), BAD_NUMBER
    )
    columns = [
        f"CAST({_safe_cast_sql(field) if field.name in layout else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
        for field in EVENT_SCHEMA
    ]
    return to_parsed_frame(decoded_df, lines_df.columns, columns, parse_error)


def _safe_cast_sql(field: StructField) -> str:
    """Build SQL that casts a field to its schema type, yielding null for invalid values."""
    raw_value = f"_text.{field.name}"
    if field.dataType == LongType():
        return f"if({raw_value} RLIKE r'{_INTEGER_PATTERN}', try_cast({raw_value} AS bigint), NULL)"
    if field.dataType == DoubleType():
        cast_value = f"try_cast({raw_value} AS double)"
        return f"if({raw_value} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_value}) < double('inf'), {cast_value}, NULL)"
    return raw_value
