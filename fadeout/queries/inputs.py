"""Readers for the input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.operators.cleaning import clean_events
from fadeout.sources.tables import read_table


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full event log, including logged-out traffic."""
    return read_table(spark, data_dir, "listen_log")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log, keeping only events with a user ID."""
    return clean_events(read_raw_log(spark, data_dir))


def read_train_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature matrix used for model training."""
    return read_table(spark, data_dir, "churn_train")


def test_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the held-out feature matrix used for model evaluation."""
    return read_table(spark, data_dir, "churn_test")
