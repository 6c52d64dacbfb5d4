"""Churn queries: labels, the train/test split and retention."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.operators import labels, retention, splitting
from fadeout.queries.inputs import events


def cancellation_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by whether they are a cancellation confirmation."""
    return labels.flag_counts(events(spark, data_dir))


def churned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the count of the user's cancellations at or after its timestamp."""
    events_df = events(spark, data_dir).select("user_id", "session_id", "ts", "page")
    return labels.with_cancellations_ahead(events_df)


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn label for each user."""
    return labels.user_labels(events(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with repeat cancellations or activity after cancelling, with each label's time range."""
    return labels.label_conflicts(events(spark, data_dir))


def churn_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance between churned and retained users."""
    return labels.label_counts(user_labels(spark, data_dir))


def churn_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user's churn type, distinguishing downgrades from account cancellations."""
    return labels.classify_churn_types(events(spark, data_dir))


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each weekly cutoff, label users active in the prior 28 days by whether they cancel in the next 14."""
    return labels.build_horizon_labels(events(spark, data_dir))


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled users 80/20 into train and test sets."""
    return splitting.with_split(user_labels(spark, data_dir))


def split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's label and split to each event, so that no user appears in both splits."""
    return splitting.with_split(labels.with_user_label(events(spark, data_dir)))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users, churners and non-churners per split and overall."""
    users_df = splitting.count_events_per_user(events(spark, data_dir))
    return splitting.summarize_splits(splitting.with_split(users_df))


def weekly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly churn rate among active users and the number of users who downgrade."""
    return retention.weekly_churn_rate(events(spark, data_dir))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates over a cube of gender, level and region, including the grand total."""
    return retention.churn_rate_by_segment(events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort."""
    return retention.cohort_retention(events(spark, data_dir))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days until cancellation."""
    return retention.survival_curve(events(spark, data_dir))
