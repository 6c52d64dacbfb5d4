"""A compact per-user index for locating the stored events needed to process a new batch.

A user's ``days`` array has one entry per active day, holding the first and last level, the session id
range, and the batches containing that day's events. Its length is bounded by the number of calendar days.
"""

from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from fadeout.functions.times import DAY_MS, interval_index

DAYS_TYPE = (
    "array<struct<day: long, first: struct<ts: long, level: string>, last: struct<ts: long, level: string>, "
    "min_session: long, max_session: long, batches: array<string>, sessionless_batches: array<string>>>"
)


class ReadPlan(NamedTuple):
    """The days and batches to read, plus the batches to scan for events with a null session id."""

    days: list[int]
    batches: list[str]
    sessionless_batches: list[str]


def build_day_entries(events: DataFrame, batch_id: str) -> DataFrame:
    """Build one index entry per user and day in a batch."""
    batch_array = array(lit(batch_id))
    # Aggregate primitive columns first: min/max over a struct would require sorting the events.
    level_stats = events.groupBy(
        "user_id", interval_index(DAY_MS).alias("day"), "level"
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("session_id").alias("min_session"),
        F.max("session_id").alias("max_session"),
        bool_or(col("session_id").isNull()).alias("has_sessionless"),
    )
    return (
        level_stats.repartition("user_id")
        .groupBy("user_id", "day")
        .agg(
            expr("min(struct(first_ts AS ts, level))").alias("first"),
            expr("max(struct(last_ts AS ts, level))").alias("last"),
            F.min("min_session").alias("min_session"),
            F.max("max_session").alias("max_session"),
            batch_array.alias("batches"),
            when(bool_or("has_sessionless"), batch_array)
            .otherwise(array())
            .alias("sessionless_batches"),
        )
    )


def merge_entries_by_user(entries: DataFrame) -> DataFrame:
    """Merge entries with the same user and day, then collect them into a ``days`` array per user."""
    merged = (
        entries.repartition("user_id")
        .groupBy("user_id", "day")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("min_session").alias("min_session"),
            F.max("max_session").alias("max_session"),
            _union_arrays("batches"),
            _union_arrays("sessionless_batches"),
        )
    )
    return collect_entries_by_user(merged)


def collect_entries_by_user(entries: DataFrame) -> DataFrame:
    """Collect each user's entries into a ``days`` array. Entries must be unique per user and day."""
    return entries.groupBy("user_id").agg(
        collect_list(struct(*entries.columns[1:])).alias("days")
    )


def plan_history_read(new_entries: DataFrame, old_entries: DataFrame) -> ReadPlan:
    """Plan a read of the stored events that share a day, or may share a session, with a user's new events."""
    old = old_entries.alias("old")
    new = collect_entries_by_user(new_entries).alias("new")
    sessions_overlap = (
        "fresh.min_session <= old.max_session AND old.min_session <= fresh.max_session"
    )
    is_affected = (
        f"exists(new.days, fresh -> fresh.day = old.day OR {sessions_overlap})"
    )
    has_sessionless = "exists(new.days, fresh -> size(fresh.sessionless_batches) > 0)"
    required_reads = old.join(new, "user_id").selectExpr(
        f"if({is_affected}, day, NULL) AS day",
        f"if({is_affected}, batches, NULL) AS batches",
        f"if({has_sessionless}, sessionless_batches, NULL) AS sessionless_batches",
    )
    return ReadPlan(
        *required_reads.agg(
            collect_set("day"),
            _union_arrays("batches"),
            _union_arrays("sessionless_batches"),
        ).first()
    )


def day_boundary_events(entries: DataFrame) -> DataFrame:
    """Return each day's first and last event, the only ones needed to detect level changes on other days."""
    return entries.select("user_id", inline(array("first", "last")))


def day_range_filter(days: Iterable[int]) -> Column:
    """Build a ``ts`` filter for the given days, using ranges to allow data skipping via Parquet statistics."""
    ranges = []
    for _, consecutive_days in groupby(
        enumerate(sorted(days)), lambda indexed_day: indexed_day[1] - indexed_day[0]
    ):
        consecutive_days = [day for _, day in consecutive_days]
        ranges.append(
            f"ts >= {consecutive_days[0] * DAY_MS} AND ts < {(consecutive_days[-1] + 1) * DAY_MS}"
        )
    return expr(" OR ".join(ranges) or "false")


def _union_arrays(column: str) -> Column:
    return array_distinct(flatten(collect_set(column))).alias(column)
