"""Churn labels. A user has churned once they confirm a cancellation; a downgrade is not churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    lit,
    when,
    xxhash64,
)

from fadeout.functions.aggregates import count_page, first_page_ts, has_page
from fadeout.functions.times import week_start_date, week_index
from fadeout.operators.skew import join_per_user, with_salts, with_time_bucket
from fadeout.schema import CANCELLATION_PAGE, SUBMIT_DOWNGRADE_PAGE


def flag_cancellations(events: DataFrame) -> DataFrame:
    """Add ``user_cancelled``: 1 on the event that confirms a cancellation, else 0."""
    return events.withColumn(
        "user_cancelled", (col("page") == CANCELLATION_PAGE).cast("int")
    )


def flag_counts(events: DataFrame) -> DataFrame:
    """Count events with and without the cancellation flag."""
    return (
        flag_cancellations(events)
        .groupBy("user_cancelled")
        .agg(count("*").alias("n_events"))
    )


def first_cancellations(events: DataFrame) -> DataFrame:
    """Return one row per churner, with their earliest cancellation timestamp as ``cancelled_ts``."""
    cancellations = events.filter(col("page") == CANCELLATION_PAGE)
    return cancellations.groupBy("user_id").agg(F.min("ts").alias("cancelled_ts"))


def churners(events: DataFrame) -> DataFrame:
    """Return one row per churner, with ``churned`` set to 1. Reads only cancellation events."""
    return first_cancellations(events).selectExpr("user_id", "1L AS churned")


def user_labels(events: DataFrame) -> DataFrame:
    """Return one row per user, with ``churned`` set to 1 if they ever cancelled, regardless of later activity."""
    return events.groupBy("user_id").agg(has_page(CANCELLATION_PAGE).alias("churned"))


def label_counts(labels: DataFrame) -> DataFrame:
    """Return the class balance: the number and share of users with each label."""
    counts = labels.groupBy("churned").agg(count("*").alias("n_users"))
    return counts.withColumn("share", expr("n_users / sum(n_users) OVER ()"))


def with_user_label(events: DataFrame) -> DataFrame:
    """Add the user's 0/1 label to each event as ``churned``."""
    return join_per_user(events, churners(events), "left").fillna({"churned": 0})


def with_cancellations_ahead(events: DataFrame) -> DataFrame:
    """Add the cancellation flag and ``churned``, the user's cancellation count at or after each event."""
    return _count_future_cancellations(
        flag_cancellations(events), _cancellation_markers(events)
    )


def label_conflicts(events: DataFrame) -> DataFrame:
    """Summarize the labels of users for whom :func:`with_cancellations_ahead` gives no single 0/1 label.

    These users cancelled more than once, or have events after their only cancellation.
    """
    conflicting_users = (
        events.groupBy("user_id")
        .agg(
            count_page(CANCELLATION_PAGE).alias("n_cancellations"),
            (F.max("ts") > first_page_ts(CANCELLATION_PAGE)).alias("went_on"),
        )
        .filter("n_cancellations > 1 OR went_on")
        .select("user_id")
    )
    conflicting_user_events = join_per_user(events, conflicting_users, "semi")
    return (
        _count_future_cancellations(
            conflicting_user_events, _cancellation_markers(events)
        )
        .groupBy("user_id", "churned")
        .agg(
            count("*").alias("n_events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _cancellation_markers(events: DataFrame) -> DataFrame:
    """Build marker rows per churner and time bucket: cancellations by ``ts``, and the total in later buckets.

    The marker for later buckets has a null ``ts``.
    """
    bucketed = with_time_bucket(events)
    n_cancellations = count_page(CANCELLATION_PAGE).alias("n_marked")
    cancellations = bucketed.filter(col("page") == CANCELLATION_PAGE)
    bucket_markers = cancellations.groupBy("user_id", "slice", "ts").agg(
        n_cancellations
    )
    reverse_window = Window.partitionBy("user_id").orderBy(desc("slice"))
    future_markers = (
        bucketed.groupBy("user_id", "slice")
        .agg(n_cancellations)
        .withColumn(
            "n_marked", F.sum("n_marked").over(reverse_window) - col("n_marked")
        )
        .filter("n_marked > 0")
    )
    return bucket_markers.unionByName(future_markers, allowMissingColumns=True)


def _count_future_cancellations(events: DataFrame, markers: DataFrame) -> DataFrame:
    """Union markers with events and take their reverse running sum within each salted time bucket."""
    events, markers = (
        df.withColumn("_key", xxhash64("slice", "user_id"))
        for df in (with_time_bucket(events), markers)
    )
    events, markers = with_salts(
        events, markers, "_key", events.groupBy("_key").agg(count("*").alias("n_rows"))
    )
    reverse_window = Window.partitionBy("slice", "user_id", "_salt").orderBy(
        desc_nulls_first("ts")
    )
    return (
        events.unionByName(markers, allowMissingColumns=True)
        .withColumn("churned", coalesce(F.sum("n_marked").over(reverse_window), lit(0)))
        .filter("n_marked IS NULL")
        .drop("slice", "_key", "_salt", "n_marked")
    )


def classify_churn_types(events: DataFrame) -> DataFrame:
    """Classify each user as retained, downgraded, cancelled, or downgraded and then cancelled."""
    churn_type_sql = """CASE
        WHEN first_cancel_ts IS NULL THEN if(first_downgrade_ts IS NULL, 'retained', 'downgraded')
        WHEN first_downgrade_ts <= first_cancel_ts THEN 'downgraded_then_cancelled'
        ELSE 'cancelled' END AS kind"""
    return (
        events.groupBy("user_id")
        .agg(
            first_page_ts(SUBMIT_DOWNGRADE_PAGE).alias("first_downgrade_ts"),
            first_page_ts(CANCELLATION_PAGE).alias("first_cancel_ts"),
        )
        .selectExpr("user_id", churn_type_sql, "first_downgrade_ts", "first_cancel_ts")
    )


def build_horizon_labels(
    events: DataFrame, lookback_weeks: int = 4, horizon_weeks: int = 2
) -> DataFrame:
    """For each Monday cutoff, label recently active users by whether they cancel within the horizon.

    Users who cancelled before the cutoff are excluded. Cutoffs whose horizon extends past the end
    of the log are dropped because their labels are not yet known.
    """
    last_week = events.agg(F.max(week_index())).scalar()
    cancel_week = F.min(when(col("cancelled") == 1, col("week")))
    return (
        events.groupBy("user_id", week_index().alias("week"))
        .agg(
            count("*").alias("n_events"), has_page(CANCELLATION_PAGE).alias("cancelled")
        )
        .withColumn("cancel_week", cancel_week.over(Window.partitionBy("user_id")))
        .withColumn(
            "cutoff", expr(f"explode(sequence(week + 1, week + {lookback_weeks}))")
        )
        .filter("cancel_week IS NULL OR cancel_week >= cutoff")
        .filter(col("cutoff") + horizon_weeks <= last_week)
        .groupBy("cutoff", "user_id")
        .agg(
            F.sum("n_events").alias("n_recent_events"),
            expr(
                f"max(if(cancel_week < cutoff + {horizon_weeks}, 1, 0)) AS churns_soon"
            ),
        )
        .withColumn("cutoff", week_start_date(col("cutoff")))
    )
