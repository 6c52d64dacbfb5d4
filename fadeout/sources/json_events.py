"""Strict parsing, schema inference and per-file audit reports for JSON event lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    inline_outer,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

from fadeout.functions.times import HOUR_MS, epoch_millis
from fadeout.schema import EVENT_FIELDS
from fadeout.sources.parsed import (
    BAD_NUMBER,
    MALFORMED,
    to_parsed_frame,
    with_column_evaluated_once,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
_RAW_SCHEMA = ", ".join(
    f"{raw_name} {dtype.simpleString()}" for _, raw_name, dtype in EVENT_FIELDS
)
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Matches values, other than length, that are or may contain a number the parser would reformat.
_RESERIALIZED_VALUE_PATTERN = r'(?<!"length)"\s*+:\s*+(?:[\[{]|-0|-?\d++[.eE])'
_NUMBER_MARKER = "number-5f1c9e0b7a3d4c68:"


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` of each line into a parsed DataFrame (see :mod:`fadeout.sources.parsed`).

    Each line must be exactly one JSON object whose numeric fields hold unquoted numbers of the expected
    type. Unknown fields are ignored. Non-string values in string fields are kept as JSON text,
    preserving the original formatting of numbers.
    """
    event = from_json("body", f"{_RAW_SCHEMA}, _unparsed string", _STRICT_JSON_OPTIONS)
    # Reparse only failed lines, with no data fields, to distinguish syntax errors from invalid numbers.
    has_syntax_error = from_json("body", "_unparsed string", _STRICT_JSON_OPTIONS)[
        "_unparsed"
    ].isNotNull()
    parse_error = when(
        col("_event").isNull() | ~_is_single_json_value(), MALFORMED
    ).when(
        col("_event._unparsed").isNotNull(),
        when(has_syntax_error, MALFORMED).otherwise(BAD_NUMBER),
    )
    decoded = with_column_evaluated_once(
        with_column_evaluated_once(lines, "_event", event),
        "_spelled",
        _parse_numbers_as_strings(),
    )
    strip_markers_sql = rf"""regexp_replace(_spelled.{{0}}, r'"?{_NUMBER_MARKER}([-+.\deE]+)"?', '$1')"""
    event_exprs = [
        f"nvl({strip_markers_sql.format(raw_name) if dtype == StringType() else 'NULL'}, _event.{raw_name}) AS {column}"
        for column, raw_name, dtype in EVENT_FIELDS
    ]
    return to_parsed_frame(decoded, lines.columns, event_exprs, parse_error)


def _parse_numbers_as_strings() -> Column:
    """Parse string fields with numbers as marker-prefixed strings. Null for most lines, which do not need it."""
    next_number_pattern = (
        r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\d-]++)*+)([-+.\deE]++)'
    )
    marked_body = regexp_replace("body", next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')
    schema = ", ".join(
        f"{raw_name} string"
        for _, raw_name, dtype in EVENT_FIELDS
        if dtype == StringType()
    )
    return when(
        col("body").rlike(_RESERIALIZED_VALUE_PATTERN),
        from_json(marked_body, schema, _STRICT_JSON_OPTIONS),
    )


def _is_single_json_value() -> Column:
    """Check that ``body`` has no trailing content after the object, which ``from_json`` would ignore.

    In the common case, the only closing brace is the last character. Otherwise, the line must parse
    as one element when wrapped in an array, and as two when another element is appended.
    """
    return expr(
        """(endswith(body, '}') AND octet_length(substring_index(body, '}', 1)) + 1 = octet_length(body))
        OR (json_array_length('[' || body || ']') <=> 1
            AND json_array_length('[' || body || ',0]') <=> 2)"""
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the type of each top-level field in well-formed lines, with presence and non-null counts.

    A mix of integers and other numbers widens to ``double``; any other mix becomes ``string``.
    If a line has duplicate keys, the last value is used.
    """
    # Parsing values as strings drops their quotes, so prefix every JSON string with "s" to identify it.
    marked_body = regexp_replace("body", _JSON_STRING_PATTERN, '"s$1"')
    objects = with_column_evaluated_once(
        lines.filter(_is_single_json_value()),
        "fields",
        from_json(marked_body, "map<string,string>", _STRICT_JSON_OPTIONS),
    )
    deduplicated_entries_sql = """if(
        size(array_distinct(map_keys(fields))) = size(fields),
        map_entries(fields),
        filter(
            reverse(map_entries(fields)),
            (entry, index) -> array_position(reverse(map_keys(fields)), entry.key) = index + 1))"""
    value_type_sql = """CASE
        WHEN value IS NULL THEN NULL
        WHEN startswith(value, 's') THEN 'string'
        WHEN startswith(value, '{') THEN 'struct'
        WHEN startswith(value, '[') THEN 'array'
        WHEN value IN ('true', 'false') THEN 'boolean'
        WHEN contains(value, '.') OR try_cast(value AS bigint) IS NULL THEN 'double'
        ELSE 'bigint' END"""
    common_type_sql = """CASE
        WHEN count(type) = 1 THEN max(type)
        WHEN bool_and(type IN ('bigint', 'double')) THEN 'double'
        ELSE 'string' END"""
    return (
        objects.selectExpr(f"{deduplicated_entries_sql} AS entries")
        .select(inline_outer("entries"))
        .filter("key IS NOT NULL")
        .groupBy("key", expr(value_type_sql).alias("type"))
        .agg(count("*").alias("n_lines"))
        .groupBy(expr("substring(key, 2) AS field"))
        .agg(
            expr(common_type_sql).alias("data_type"),
            F.sum("n_lines").alias("n_present"),
            expr("sum(if(type IS NULL, 0, n_lines)) AS n_non_null"),
        )
    )


def landing_report(lines: DataFrame, late_threshold_ms: int = HOUR_MS) -> DataFrame:
    """Report accepted, malformed and invalid line counts and late-arrival metrics for each landed file."""
    return (
        parse_json_lines(lines)
        .withColumn("received_ms", epoch_millis("received_at"))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            expr("count_if(reason IS NULL) AS n_accepted"),
            expr(f"count_if(reason = '{MALFORMED}') AS n_malformed"),
            expr(f"count_if(reason != '{MALFORMED}') AS n_invalid"),
            expr(
                f"count_if(reason IS NULL AND ts < received_ms - {late_threshold_ms}) AS n_late"
            ),
            expr(
                "max(if(reason IS NULL, try_subtract(received_ms, ts), NULL)) AS max_delay_ms"
            ),
        )
    )
