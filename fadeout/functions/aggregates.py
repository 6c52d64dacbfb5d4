"""Aggregate expressions over events, and ratios derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fadeout.functions.text import sql_name, sql_text


def count_page(page: str) -> Column:
    """Count the events on a page."""
    return expr(f"count_if(page = {sql_text(page)})")


def has_page(page: str) -> Column:
    """Return 1 if any event is on the page, otherwise 0."""
    return expr(f"max(bigint(page = {sql_text(page)}))")


def first_page_ts(page: str) -> Column:
    """Return the timestamp of the earliest event on a page, or null if there is none."""
    return expr(f"min(ts) FILTER (WHERE page = {sql_text(page)})")


def latest_value_struct(col_name: str) -> Column:
    """Return a column's latest non-null value as ``struct(ts, value)``, breaking ties by greatest value.

    Partial results from several groups can be merged with ``max``.
    """
    quoted_col = sql_name(col_name)
    return expr(
        f"max(struct(ts, {quoted_col} AS value)) FILTER (WHERE {quoted_col} IS NOT NULL)"
    )


def latest_value(col_name: str) -> Column:
    """Return a column's latest non-null value by ``ts``, breaking ties by greatest value."""
    return latest_value_struct(col_name).getField("value")


def rounded_mean_sql(total: str, count: str) -> str:
    """Build SQL for ``total / count`` rounded half up to two decimals, or 0 when the count is 0.

    Integer arithmetic prevents floating-point error from rounding midpoints such as 201/200 down.
    """
    return f"if({count} > 0, ((200 * {total} + {count}) div (2 * {count})) / 100, 0D)"
