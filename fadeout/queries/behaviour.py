"""User behaviour queries: sessions, funnels, page transitions and subscription history."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.operators import journeys, levels, sessions
from fadeout.queries.inputs import events


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: time range, song, advert and artist counts, listening time and last page."""
    return sessions.summarize_sessions(events(spark, data_dir))


def plan_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-session conversion rates for the upgrade, downgrade and cancellation funnels."""
    return sessions.compute_funnel_conversion(events(spark, data_dir))


def artist_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per artist, plus the thumbs up, thumbs down and playlist additions during those plays."""
    return sessions.artist_feedback(events(spark, data_dir))


def level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's history of free and paid subscription periods."""
    return levels.build_level_periods(events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page transition counts and probabilities for churners and non-churners."""
    return journeys.page_transitions(events(spark, data_dir))


def paths_before_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their last three actions before cancelling, excluding song plays."""
    return journeys.paths_before_cancellation(events(spark, data_dir))


def cancellation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a cancellation from each page."""
    return journeys.cancellation_probabilities(events(spark, data_dir))
