"""Standalone per-user statistics, for inspecting one feature without building the full matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from fadeout.functions.aggregates import latest_value, rounded_mean_sql
from fadeout.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from fadeout.operators.skew import time_bucket_window, join_per_user, with_time_bucket
from fadeout.schema import (
    ARTIST_FEATURE,
    COUNT_PAGES,
    MEAN_PAGES,
    SESSION_KEY,
    SONG_PAGE,
)

TREND_WINDOW_MS = 14 * DAY_MS


def page_statistics(events: DataFrame) -> DataFrame:
    """Return ``event_count`` per user and visited page, and its mean over sessions containing the page."""
    return (
        events.groupBy(*SESSION_KEY, "page")
        .agg(count("*").alias("n_events"))
        .groupBy("user_id", "page")
        .agg(
            F.sum("n_events").alias("event_count"),
            expr(rounded_mean_sql("sum(n_events)", "count(*)")).alias(
                "mean_per_session"
            ),
        )
    )


def session_page_means(
    events: DataFrame, pages: Sequence[str] = MEAN_PAGES
) -> DataFrame:
    """Return the mean event count per user and visited page, over sessions containing the page."""
    return page_statistics(events.filter(col("page").isin(*pages))).drop("event_count")


def page_counts(events: DataFrame, pages: Sequence[str] = COUNT_PAGES) -> DataFrame:
    """Count events per user and visited page."""
    visits = events.filter(col("page").isin(*pages))
    return visits.groupBy("user_id", "page").agg(count("*").alias("n_events"))


def artists_per_session(events: DataFrame) -> DataFrame:
    """Return each user's mean number of distinct artists per session, counting null as a value."""
    return (
        events.select(*SESSION_KEY, "artist")
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(count("*").alias("n_artists"))
        .groupBy("user_id")
        .agg(expr(rounded_mean_sql("sum(n_artists)", "count(*)")).alias(ARTIST_FEATURE))
    )


def user_gender(events: DataFrame) -> DataFrame:
    """Return each user's latest non-null gender and number of distinct gender values."""
    return (
        events.groupBy("user_id", "gender")
        .agg(F.max("ts").alias("ts"))
        .groupBy("user_id")
        .agg(latest_value("gender").alias("gender"), count("gender").alias("n_genders"))
    )


def time_features(events: DataFrame) -> DataFrame:
    """Compute tenure, active days, mean session length, longest inactivity gap and listening trend per user.

    Tenure and the two 14-day trend windows are relative to each user's last event.
    """
    users = (
        events.groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.min("registration").alias("registration"),
        )
        .groupBy("user_id")
        .agg(
            expr(
                f"(double(max(end_ts)) - min(registration)) / {DAY_MS} AS tenure_days"
            ),
            expr(f"avg(end_ts - start_ts) / {MINUTE_MS} AS mean_session_minutes"),
        )
    )
    return (
        users.join(_compute_gaps_and_active_days(events), "user_id")
        .join(_compute_listening_trend(events), "user_id", "left")
        .selectExpr(
            "user_id",
            "tenure_days",
            "active_days",
            "mean_session_minutes",
            "longest_break_hours",
            "coalesce(songs_last_14d, 0) AS songs_last_14d",
            "coalesce(songs_prior_14d, 0) AS songs_prior_14d",
        )
    )


def _compute_gaps_and_active_days(events: DataFrame) -> DataFrame:
    previous_end = lag("end_ts").over(Window.partitionBy("user_id").orderBy("slice"))
    max_gap_sql = "max(greatest(longest_inside, start_ts - previous_end, 0))"
    same_day_sql = f"start_ts div {DAY_MS} = previous_end div {DAY_MS}"
    return (
        with_time_bucket(events.select("user_id", "ts").distinct())
        .withColumn("gap", col("ts") - lag("ts").over(time_bucket_window(["user_id"])))
        .groupBy("slice", "user_id")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.max("gap").alias("longest_inside"),
        )
        .withColumn("previous_end", previous_end)
        .groupBy("user_id")
        .agg(
            expr(f"count(*) - count_if({same_day_sql}) AS active_days"),
            expr(f"{max_gap_sql} / {HOUR_MS} AS longest_break_hours"),
        )
    )


def _compute_listening_trend(events: DataFrame) -> DataFrame:
    last_seen = events.groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    return (
        join_per_user(events.filter(col("page") == SONG_PAGE), last_seen)
        .withColumn("fortnights_ago", expr(f"(last_ts - ts) div {TREND_WINDOW_MS}"))
        .groupBy("user_id")
        .agg(
            expr("count_if(fortnights_ago = 0) AS songs_last_14d"),
            expr("count_if(fortnights_ago = 1) AS songs_prior_14d"),
        )
    )
