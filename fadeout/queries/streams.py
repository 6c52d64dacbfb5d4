"""Queries that run each streaming job until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.runtime import scratch_path
from fadeout.sources.tables import stream_table
from fadeout.streaming.aggregates import HourlyActivity, UserState
from fadeout.streaming.clean_log import CleanLog
from fadeout.streaming.features import LiveFeatures
from fadeout.streaming.visits import Visits


def stream_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming JSON lines into a clean, typed, deduplicated event log."""
    job = CleanLog(spark, scratch_path(spark, "clean-log"))
    return job.catch_up(stream_table(spark, data_dir, "json_lines"))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, songs, adverts, errors and cancellations per hour and subscription level."""
    job = HourlyActivity(spark, scratch_path(spark, "hourly-activity"))
    return job.catch_up(stream_table(spark, data_dir, "listen_log"))


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's current subscription level, last activity and churn status."""
    job = UserState(spark, scratch_path(spark, "user-state"))
    return job.catch_up(stream_table(spark, data_dir, "listen_log"))


def stream_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature matrix incrementally from the event stream."""
    job = LiveFeatures(spark, scratch_path(spark, "live-features"))
    return job.catch_up(stream_table(spark, data_dir, "listen_log"))


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity gap."""
    job = Visits(spark, scratch_path(spark, "visits"))
    return job.catch_up(stream_table(spark, data_dir, "listen_log"))
