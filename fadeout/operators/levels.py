"""The history of each user's subscription level. Events are ordered by ``ts``, then by level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from fadeout.functions.aggregates import latest_value_struct
from fadeout.operators.skew import time_bucket_window, with_time_bucket
from fadeout.runtime import checkpoint
from fadeout.schema import LEVEL_FEATURE


def count_level_changes(events: DataFrame) -> DataFrame:
    """Count, per user, the pairs of consecutive events whose levels are both non-null and differ."""
    timelines = aggregate_timelines(
        events.selectExpr("user_id", "ts", "level", "string(NULL) AS gender")
    )
    return timelines.select("user_id", col("n_level_changes").alias(LEVEL_FEATURE))


def aggregate_timelines(
    events: DataFrame, timeline: Sequence[str] = ("user_id",), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the order-dependent aggregates per timeline: ``n_level_changes`` and ``latest_gender``.

    Columns in ``by`` must partition time on hour boundaries. A change is attributed to its later event.
    Events are shuffled once, as a set per time bucket, and a bucket is sorted only if it has multiple levels.
    """
    keys = [*timeline, *by]
    sorted_levels = "sort_array(instants).level"
    change_flags = f"zip_with({sorted_levels}, slice({sorted_levels}, 2, size(instants)), (a, b) -> a != b)"
    buckets = (
        with_time_bucket(events)
        .groupBy("slice", *keys)
        .agg(
            collect_set(struct("ts", "level")).alias("instants"),
            expr("min(level) != max(level) AS is_mixed"),
            latest_value_struct("gender").alias("latest_gender"),
        )
        .selectExpr(
            "slice",
            *keys,
            "latest_gender",
            f"if(is_mixed, size(filter({change_flags}, changed -> changed)), 0) AS n_inside",
            "array_min(instants).level AS first_level",
            "array_max(instants).level AS last_level",
        )
    )
    previous_level = lag("last_level").over(
        Window.partitionBy(*timeline).orderBy("slice")
    )
    return (
        buckets.withColumn("level_before", previous_level)
        .groupBy(*keys)
        .agg(
            expr(
                "sum(n_inside) + count_if(first_level != level_before) AS n_level_changes"
            ),
            F.max("latest_gender").alias("latest_gender"),
        )
    )


def build_level_periods(events: DataFrame) -> DataFrame:
    """Group each user's consecutive events with the same level into periods, numbered from 1.

    A period ends where the next begins. Events with a null level are ignored.
    """
    runs = checkpoint(
        _level_runs_per_time_bucket(events.filter(col("level").isNotNull()))
    )
    cross_bucket_window = Window.partitionBy("user_id").orderBy("slice")
    continues_run = col("first_level").eqNullSafe(
        lag("last_level").over(cross_bucket_window)
    )
    buckets = (
        runs.groupBy("slice", "user_id")
        .agg(
            count("*").alias("n_pieces"),
            F.min("from_ts").alias("from_ts"),
            min_by("level", "piece_no").alias("first_level"),
            max_by("level", "piece_no").alias("last_level"),
        )
        .withColumn("n_begun", col("n_pieces") - continues_run.cast("int"))
        .select(
            "slice",
            "user_id",
            (F.sum("n_begun").over(cross_bucket_window) - col("n_pieces")).alias(
                "offset"
            ),
            lead("from_ts").over(cross_bucket_window).alias("next_slice_ts"),
        )
    )
    return (
        runs.join(buckets, ["slice", "user_id"])
        .groupBy("user_id", expr("offset + piece_no AS period_no"), "level")
        .agg(
            F.min("from_ts").alias("from_ts"),
            expr("max_by(coalesce(next_piece_ts, next_slice_ts), slice) AS to_ts"),
            F.sum("n_events").alias("n_events"),
        )
    )


def _level_runs_per_time_bucket(events: DataFrame) -> DataFrame:
    bucket_window = time_bucket_window(["user_id"], "level")
    run_window = Window.partitionBy("slice", "user_id").orderBy("piece_no")
    event_counts = events.groupBy("user_id", "ts", "level").agg(
        count("*").alias("n_events")
    )
    return (
        with_time_bucket(event_counts)
        .withColumn(
            "begins", ~col("level").eqNullSafe(lag("level").over(bucket_window))
        )
        .withColumn("piece_no", count_if("begins").over(bucket_window))
        .groupBy("slice", "user_id", "piece_no", "level")
        .agg(F.min("ts").alias("from_ts"), F.sum("n_events").alias("n_events"))
        .withColumn("next_piece_ts", lead("from_ts").over(run_window))
    )
