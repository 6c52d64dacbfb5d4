"""The output format shared by all raw line parsers.

A *parsed* DataFrame has one row per line, with the input columns, the event columns and a
rejection ``reason``. For accepted lines, both ``reason`` and ``body`` are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from fadeout.schema import EVENT_COLUMNS

MALFORMED = "malformed"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"
MISSING_TS = "missing_ts"
MISSING_PAGE = "missing_page"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a plain expression into every filter that uses it. Using a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def to_parsed_frame(
    decoded: DataFrame,
    line_columns: Sequence[str],
    event_exprs: Sequence[str],
    parse_error: Column,
) -> DataFrame:
    """Build a parsed DataFrame, rejecting decoded lines with a parse error or a null ``ts`` or ``page``."""
    missing_reason_sql = f"CASE WHEN ts IS NULL THEN '{MISSING_TS}' WHEN page IS NULL THEN '{MISSING_PAGE}' END"
    return (
        with_column_evaluated_once(decoded, "reason", parse_error)
        .selectExpr(*line_columns, *event_exprs, "reason")
        .withColumn("reason", F.expr(f"coalesce(reason, {missing_reason_sql})"))
        .withColumn("body", F.expr("if(reason IS NULL, NULL, body)"))
    )


def select_accepted(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the typed event columns of accepted lines, followed by ``extra_columns``."""
    return parsed.filter("reason IS NULL").select(*EVENT_COLUMNS, *extra_columns)


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source metadata, raw text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").drop(*EVENT_COLUMNS)


def count_outcomes(parsed: DataFrame) -> DataFrame:
    """Count lines by ``outcome``, which is either ``accepted`` or a rejection reason."""
    outcome = F.expr("coalesce(reason, 'accepted') AS outcome")
    return parsed.groupBy(outcome).agg(count("*").alias("n_lines"))
