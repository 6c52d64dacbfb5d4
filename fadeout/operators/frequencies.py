"""Exact frequency tables for categorical columns, computed for all columns in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from fadeout.functions.frames import aggregate_rows, unpivot_columns
from fadeout.functions.text import sql_text
from fadeout.schema import CATEGORY_COLUMNS


def value_counts(
    events: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count rows per non-null value of each column, with values cast to string."""
    return (
        unpivot_columns(events, columns, "column_name", "string")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )


def top_values(
    events: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, n_places: int = 10
) -> DataFrame:
    """Return the most frequent values of each column, breaking ties by ascending value.

    Spark applies the rank limit before the shuffle, so the window processes only a few rows per partition.
    """
    rank_window = Window.partitionBy("column_name").orderBy(desc("n_rows"), "value")
    return (
        value_counts(events, columns)
        .select(
            "column_name",
            row_number().over(rank_window).alias("place"),
            "value",
            "n_rows",
        )
        .filter(col("place") <= n_places)
    )


def distinct_counts(
    events: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count the distinct non-null values of each column, returning 0 for a column that has none."""
    row_exprs = (
        {"column_name": name, "n_values": f"count_if(column_name = {name})"}
        for name in map(sql_text, columns)
    )
    return aggregate_rows(value_counts(events, columns), row_exprs)


def users_by_value(
    events: DataFrame, columns: Sequence[str] = ("level", "gender")
) -> DataFrame:
    """Count distinct users per value, including null. A user can be counted under several values."""
    profiles = events.select("user_id", *columns).distinct()
    return (
        unpivot_columns(profiles, columns, "column_name", "string", keep=["user_id"])
        .groupBy("column_name", "value")
        .agg(count_distinct("user_id").alias("n_users"))
    )
