"""Sketch-based approximate aggregations, for when shuffling every distinct value is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    percentile_approx,
    spark_partition_id,
)

from fadeout.functions.frames import aggregate_rows, unpivot_columns
from fadeout.functions.text import sql_name, sql_text
from fadeout.functions.times import event_date
from fadeout.runtime import checkpoint
from fadeout.schema import CATEGORY_COLUMNS, FEATURES

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# Each scan task produces a sketch. Pre-merge them in this many groups to avoid a single-task bottleneck.
NUM_MERGE_GROUPS = 512


def _with_merge_group(events: DataFrame) -> DataFrame:
    return events.withColumn("merge_group", spark_partition_id() % NUM_MERGE_GROUPS)


def _distinct_sketch_sql(name: str) -> str:
    # HLL sketches ignore empty strings, so hash the values first to make sure they are counted.
    column = sql_name(name)
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K})"


def _estimate_sql(sketch: str) -> str:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on insertion order.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def approx_distinct_counts(
    events: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    partial_sketches = (
        _with_merge_group(events)
        .groupBy("merge_group")
        .agg(
            *(
                expr(f"count({sql_name(name)}) AS n_{i}")
                for i, name in enumerate(columns)
            ),
            *(
                expr(f"{_distinct_sketch_sql(name)} AS sketch_{i}")
                for i, name in enumerate(columns)
            ),
        )
    )
    row_exprs = (
        {
            "column_name": sql_text(name),
            "n_non_null": f"coalesce(sum(n_{i}), 0)",
            "approx_values": _estimate_sql(f"hll_union_agg(sketch_{i})"),
        }
        for i, name in enumerate(columns)
    )
    return aggregate_rows(partial_sketches, row_exprs)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HLL sketch of user IDs (a few kilobytes) for each date."""
    return events.groupBy(event_date().alias("event_date")).agg(
        count("*").alias("n_events"),
        expr(_distinct_sketch_sql("user_id")).alias("users"),
    )


def approx_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and overall active users from :func:`daily_user_sketches` output."""
    periods_sql = """stack(4,
        'day', event_date,
        'week', date_sub(event_date, weekday(event_date)),
        'month', trunc(event_date, 'month'),
        'all', NULL) AS (grain, period)"""
    return (
        daily_sketches.selectExpr("*", periods_sql)
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("event_date")).alias("period_start"),
            F.sum("n_events").alias("n_events"),
            expr(_estimate_sql("hll_union_agg(users)")).alias("approx_users"),
        )
        .drop("period")
    )


def approx_frequent_values(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "artist", "song", "location"),
    min_support: float = 0.005,
) -> DataFrame:
    """Return values making up at least ``min_support`` of a column's non-null rows, with estimated counts.

    A frequent-items sketch with m counters undercounts or omits a value by at most 7/m of the rows.
    It is sized to keep that error under ``min_support / 4``, and the cutoff is ``0.75 * min_support``.
    Every frequent value is therefore returned, and none with a frequency below ``min_support / 2``.
    """
    n_counters = math.ceil(28 / min_support)

    def build_sketch_exprs(name: str) -> dict[str, str]:
        column = sql_name(name)
        top_k_sql = f"approx_top_k(string({column}), {n_counters}, {n_counters})"
        return {
            "column_name": sql_text(name),
            "candidates": f"{top_k_sql} FILTER (WHERE {column} IS NOT NULL)",
            "n_rows": f"count({column})",
        }

    # Append each column's non-null row count as a null item, so the same aggregation yields the totals.
    counts = checkpoint(
        aggregate_rows(
            _with_merge_group(events),
            map(build_sketch_exprs, columns),
            by=["merge_group"],
        )
        .selectExpr(
            "column_name",
            "inline(array_append(candidates, struct(string(NULL) AS item, n_rows AS count)))",
        )
        .groupBy("column_name", col("item").alias("value"))
        .agg(F.sum("count").alias("approx_rows"))
    )
    column_totals = counts.filter("value IS NULL").selectExpr(
        "column_name", "approx_rows AS n_total"
    )
    with_totals = counts.join(broadcast(column_totals), "column_name")
    return with_totals.filter(
        f"value IS NOT NULL AND approx_rows >= {0.75 * min_support}D * n_total"
    )


def approx_label_quartiles(
    matrix: DataFrame, features: Sequence[str] = FEATURES, rank_error: float = 0.0005
) -> DataFrame:
    """Return exact count, min and max, and quartiles within ``rank_error``, per feature and label."""
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], math.ceil(1 / rank_error))
    return (
        unpivot_columns(matrix, features, "feature", "double", keep=["churned"])
        .groupBy("feature", "churned")
        .agg(
            count("*").alias("n_users"),
            F.min("value").alias("min_value"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
            F.max("value").alias("max_value"),
        )
    )
