"""String expressions and quoting helpers for generated SQL."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index, when


def sql_name(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote a value as a SQL string literal, also escaping ``${...}`` to prevent variable substitution."""
    escaped = value.replace("\\", r"\\").replace("'", r"\'").replace("{", r"\{")
    return f"'{escaped}'"


def has_text_sql(name: str) -> str:
    """Build a SQL predicate that tests for any character other than Unicode whitespace. Nulls propagate.

    The range check is a fast path that skips the regex for values starting with visible ASCII.
    """
    quoted_col = sql_name(name)
    return rf"(({quoted_col} >= '!' AND {quoted_col} <= '~') OR {quoted_col} RLIKE r'\P{{IsWhite_Space}}')"


def has_text(name: str) -> Column:
    """Return whether the column contains any character other than Unicode whitespace. Nulls propagate."""
    return expr(has_text_sql(name))


def extract_region(location: Column) -> Column:
    """Extract the text after the last comma of a location such as ``Town-Town, XY``, or null if it has none."""
    return when(location.contains(", "), substring_index(location, ", ", -1))
