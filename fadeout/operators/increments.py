"""Incremental updates to the feature matrix's user aggregates from a batch of new events."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from fadeout.operators.features import USER_AGGREGATES, session_aggregates
from fadeout.operators.levels import aggregate_timelines
from fadeout.operators.skew import FIELD_BYTES, broadcast_or_salted_join
from fadeout.runtime import checkpoint
from fadeout.schema import SESSION_KEY

_SESSION_COLUMNS = (*SESSION_KEY, "page", "artist")


def compute_increments(
    new_events: DataFrame, session_history: DataFrame, level_history: DataFrame
) -> DataFrame:
    """Compute per-user aggregate deltas for new events, including late-arriving ones.

    ``session_history`` must contain every page and artist already seen in the new events' sessions, and
    ``level_history`` the existing events immediately before and after each new one. Extra history does
    not affect the result, so lookups can use hashed keys, which have a fixed size.
    """
    batch_stats = new_events.selectExpr(
        "approx_count_distinct(user_id) AS n_users",
        "approx_count_distinct(xxhash64(user_id, session_id)) AS n_sessions",
        "min(ts) AS first_ts",
        "min(session_id) AS first_session",
        "max(session_id) AS last_session",
    ).first()
    session_increments = _session_increments(session_history, new_events, batch_stats)
    return session_increments.join(
        _level_increments(level_history, new_events, batch_stats), "user_id"
    )


def merge_aggregates(aggregates: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge two DataFrames of user aggregates into one row per user."""
    columns = ["user_id", *USER_AGGREGATES]
    return (
        aggregates.select(*columns)
        .unionByName(increments.select(*columns))
        .groupBy("user_id")
        .agg(
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in USER_AGGREGATES.items()
            )
        )
    )


def _session_increments(
    history: DataFrame, new_events: DataFrame, batch_stats: Row
) -> DataFrame:
    """Compute session aggregate deltas by treating new events as a period after their sessions' history."""
    session_hash = xxhash64(*SESSION_KEY).alias("key")
    session_id = col("session_id")
    in_range = (
        session_id.between(batch_stats.first_session, batch_stats.last_session)
        | session_id.isNull()
    )
    matched_history = broadcast_or_salted_join(
        history.filter(in_range).select("*", session_hash),
        new_events.select(session_hash).distinct(),
        "key",
        batch_stats.n_sessions * FIELD_BYTES,
        "semi",
    )
    baseline = checkpoint(matched_history.selectExpr(*_SESSION_COLUMNS, "0 AS period"))
    combined = baseline.unionByName(
        new_events.selectExpr(*_SESSION_COLUMNS, "1 AS period")
    )
    return (
        session_aggregates(combined, by_period=True).filter("period = 1").drop("period")
    )


def _level_increments(
    history: DataFrame, new_events: DataFrame, batch_stats: Row
) -> DataFrame:
    """Compute each user's level change delta and their latest gender in the batch.

    The delta is the count with the new events (sign 1) minus the count without them (sign -1), and
    can be negative if a new event has a null level. From the history before the earliest new event,
    only the last event of each level is needed.
    """

    def compact_history(events: DataFrame, cutoff_ts: Column) -> DataFrame:
        grouping_ts = when(col("ts") >= cutoff_ts, col("ts"))
        last_events = events.groupBy("user_id", "level", grouping_ts).agg(
            F.max("ts").alias("ts")
        )
        return last_events.select("user_id", "ts", "level")

    user_hash = xxhash64("user_id").alias("key")
    matched_history = broadcast_or_salted_join(
        compact_history(history, lit(batch_stats.first_ts)).select("*", user_hash),
        new_events.groupBy(user_hash).agg(F.min("ts").alias("first_ts")),
        "key",
        2 * batch_stats.n_users * FIELD_BYTES,
    )
    baseline = compact_history(matched_history, col("first_ts"))
    baseline = baseline.withColumn("sign", expr("explode(array(-1, 1))"))
    new_rows = new_events.selectExpr("user_id", "ts", "level", "gender", "1 AS sign")
    return (
        aggregate_timelines(
            baseline.unionByName(new_rows, allowMissingColumns=True),
            timeline=["user_id", "sign"],
        )
        .groupBy("user_id")
        .agg(
            expr("sum(sign * n_level_changes) AS n_level_changes"),
            expr("max(latest_gender) AS latest_gender"),
        )
    )
