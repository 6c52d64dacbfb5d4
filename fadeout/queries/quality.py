"""Data quality checks for the raw event log and the feature files."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.functions.frames import union_all
from fadeout.operators import cleaning, profiling
from fadeout.operators.splitting import SPLITS
from fadeout.queries.inputs import read_raw_log
from fadeout.sources.tables import read_with_inferred_schema


def inspect_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log: row count, schema, and null and blank counts per column."""
    return profiling.profile_columns(
        read_with_inferred_schema(spark, data_dir, "listen_log")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of the raw log's numeric columns."""
    return profiling.summarize_numeric_columns(read_raw_log(spark, data_dir))


def column_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the columns of each data type in the log and both feature files."""
    tables = ("listen_log", "churn_train", "churn_test")
    return profiling.column_type_counts(
        {name: read_with_inferred_schema(spark, data_dir, name) for name in tables}
    )


def page_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each song and profile column is never, sometimes or always null for each page."""
    return profiling.null_patterns(read_raw_log(spark, data_dir))


def log_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows that violate each data quality rule."""
    return profiling.count_rule_violations(read_raw_log(spark, data_dir))


def blank_user_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten events with a blank user ID as a sample of logged-out traffic."""
    return cleaning.blank_user_preview(read_raw_log(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out events with a null or blank user ID."""
    return cleaning.clean_events(read_raw_log(spark, data_dir))


def validate_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, class balance, nulls, unusable rows and user overlap for the train and test files."""
    return profiling.validate_feature_files(
        read_with_inferred_schema(spark, data_dir, "churn_train"),
        read_with_inferred_schema(spark, data_dir, "churn_test"),
    )


def inspect_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks per column in the train and test files to locate missing values."""
    split_dfs = {
        split: read_with_inferred_schema(spark, data_dir, f"churn_{split}")
        for split in SPLITS
    }
    return union_all(
        profiling.profile_columns(df).selectExpr(f"'{split}' AS split", "*")
        for split, df in split_dfs.items()
    )
