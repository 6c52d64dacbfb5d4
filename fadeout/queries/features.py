"""Queries that build and store per-user features and compare their distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fadeout.functions.frames import unpivot_columns, union_all
from fadeout.operators import (
    distributions,
    features,
    labels,
    levels,
    sketches,
    user_stats,
)
from fadeout.operators.splitting import SPLITS
from fadeout.plans import feature_files, snapshots
from fadeout.plans.feature_store import FeatureStore, refresh_from_lines
from fadeout.queries.inputs import events, read_raw_log, read_train_file
from fadeout.runtime import materialize, scratch_path
from fadeout.schema import MATRIX_SCHEMA
from fadeout.sources.event_files import restore_json_files
from fadeout.sources.tables import read_table


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's label, 18 behavioural features and gender to Parquet and read them back."""
    return materialize(
        features.feature_matrix(events(spark, data_dir)), "feature-matrix"
    )


def build_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train and test feature files from the landed JSON files and return their union."""
    scratch_dir = scratch_path(spark, "feature-files")
    json_files = restore_json_files(
        read_table(spark, data_dir, "json_lines"), f"{scratch_dir}/raw"
    )
    feature_files.build_feature_files(
        spark, json_files, f"{scratch_dir}/train", f"{scratch_dir}/test"
    )
    return union_all(
        spark.read.schema(MATRIX_SCHEMA)
        .parquet(f"{scratch_dir}/{split}")
        .withColumn("split", lit(split))
        for split in SPLITS
    )


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end snapshots of the feature matrix and return all of them."""
    path = scratch_path(spark, "snapshots")
    events_df = events(spark, data_dir)
    snapshots.build_snapshots(
        events_df, path, snapshots.get_monthly_snapshot_dates(events_df)
    )
    return snapshots.read_snapshots(spark, path)


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a feature store from the log, apply the landed lines in weekly batches and read it back."""
    store = FeatureStore(
        spark, scratch_path(spark, "feature-store"), read_raw_log(spark, data_dir)
    )
    refresh_from_lines(store, read_table(spark, data_dir, "json_lines"))
    return store.read()


def session_page_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user mean counts for 14 actions, averaged over the sessions containing each action."""
    return user_stats.session_page_means(events(spark, data_dir))


def submitted_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's submitted upgrades and downgrades."""
    return user_stats.page_counts(events(spark, data_dir))


def artists_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean number of distinct artists per session."""
    return user_stats.artists_per_session(events(spark, data_dir))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's changes between the free and paid levels."""
    return levels.count_level_changes(events(spark, data_dir))


def user_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest recorded gender and number of distinct gender values."""
    return user_stats.user_gender(events(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's tenure, active days, session length, longest inactivity gap and listening trend."""
    return user_stats.time_features(events(spark, data_dir))


def label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per feature for churners and non-churners in the event log."""
    return distributions.label_comparison(
        features.feature_matrix(events(spark, data_dir))
    )


def page_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics by label for each page's event count and per-session mean.

    Useful for identifying candidate features.
    """
    events_df = events(spark, data_dir)
    metric_columns = ["event_count", "mean_per_session"]
    long_df = unpivot_columns(
        user_stats.page_statistics(events_df),
        metric_columns,
        "statistic",
        "double",
        ["user_id", "page"],
    )
    stats_df = distributions.compare_by_label(
        long_df, labels.user_labels(events_df), ["page", "statistic"]
    )
    return stats_df.withColumnRenamed("n_with_value", "n_with_page")


def label_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot whiskers and outlier counts for each training feature, by label."""
    return distributions.label_outliers(read_train_file(spark, data_dir))


def approx_label_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each training feature for churners and non-churners."""
    return sketches.approx_label_quartiles(read_train_file(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the training features and the churn label."""
    return distributions.correlations(read_train_file(spark, data_dir))


def auc_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each training feature, using its value as the score."""
    return distributions.auc_by_feature(read_train_file(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training set and the users in the event log."""
    current_df = features.feature_matrix(events(spark, data_dir))
    return distributions.feature_drift(read_train_file(spark, data_dir), current_df)
