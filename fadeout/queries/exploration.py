"""Exploratory queries on the event log: exact and approximate frequencies and activity over time."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.operators import activity, frequencies, sketches
from fadeout.queries.inputs import events
from fadeout.runtime import materialize


def explore_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent users, artists, songs, pages, locations and other categorical values."""
    return frequencies.top_values(events(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table for each categorical column."""
    return frequencies.value_counts(events(spark, data_dir))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count for each categorical column."""
    return frequencies.distinct_counts(events(spark, data_dir))


def unique_users_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by subscription level and by gender."""
    return frequencies.users_by_value(events(spark, data_dir))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its UTC timestamp, formatted timestamp and date parts."""
    events_df = events(spark, data_dir).select("user_id", "session_id", "ts", "page")
    return activity.with_time_parts(events_df)


def songs_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song plays by UTC hour of the day."""
    return activity.count_songs_by(events(spark, data_dir), "hour")


def songs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song plays by month of the year."""
    return activity.count_songs_by(events(spark, data_dir), "month")


def months_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with events in each calendar month covered by the log."""
    return activity.months_covered(events(spark, data_dir))


def daily_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts with the cumulative percentage of all events."""
    return activity.daily_cumulative_share(events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day active user counts for each date."""
    return activity.rolling_active_users(events(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count for each categorical column, at lower cost than an exact count."""
    return sketches.approx_distinct_counts(events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily user sketches and merge them to estimate active users over longer periods."""
    sketches_df = materialize(
        sketches.daily_user_sketches(events(spark, data_dir)), "daily-sketches"
    )
    return sketches.approx_active_users(sketches_df)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, artists, songs and locations in at least 0.5% of events, without counting every value."""
    return sketches.approx_frequent_values(events(spark, data_dir))
