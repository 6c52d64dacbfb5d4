"""Data quality metrics. Each report takes one pass, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fadeout.functions.frames import aggregate_rows, create_report_df, union_all
from fadeout.functions.text import has_text_sql, sql_name, sql_text
from fadeout.operators.cleaning import clean_events, event_digest, has_user
from fadeout.operators.labels import first_cancellations
from fadeout.operators.skew import join_per_user
from fadeout.schema import PROFILE_COLUMNS, SONG_COLUMNS, SONG_PAGE


def get_columns_by_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns with the given SQL types, in the order of ``types``."""
    return [
        name
        for target_type in types
        for name, dtype in df.dtypes
        if dtype == target_type
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's type, row count, null count and, for strings, blank count."""

    def build_row_exprs(name: str, dtype: str) -> dict[str, str]:
        blank_count_sql = (
            f"count_if(NOT {has_text_sql(name)})"
            if dtype == "string"
            else "bigint(NULL)"
        )
        return {
            "column_name": sql_text(name),
            "data_type": sql_text(dtype),
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({sql_name(name)})",
            "n_blank": blank_count_sql,
        }

    return aggregate_rows(
        df, (build_row_exprs(name, dtype) for name, dtype in df.dtypes)
    )


def summarize_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation and range of every bigint and double column."""

    def build_row_exprs(name: str) -> dict[str, str]:
        value = f"double({sql_name(name)})"
        return {
            "column_name": sql_text(name),
            "n_values": f"count({value})",
            "mean": f"avg({value})",
            "std_dev": f"stddev_samp({value})",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
        }

    return aggregate_rows(
        df, map(build_row_exprs, get_columns_by_type(df, "bigint", "double"))
    )


def column_type_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the column count and names per table and data type. No rows are read."""
    rows = []
    for table_name, df in tables.items():
        for dtype in sorted({dtype for _, dtype in df.dtypes}):
            names = sorted(get_columns_by_type(df, dtype))
            rows.append((table_name, dtype, len(names), " | ".join(names)))
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, data_type string, n_columns int, column_names string"
    return create_report_df(spark, rows, schema)


def null_patterns(
    log: DataFrame,
    by: str = "page",
    columns: Sequence[str] = SONG_COLUMNS + PROFILE_COLUMNS,
) -> DataFrame:
    """Report whether each column is never, sometimes or always null for each value of ``by``."""
    row_exprs = (
        {
            "column_name": sql_text(name),
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({sql_name(name)})",
        }
        for name in columns
    )
    pattern = (
        "CASE n_null WHEN 0 THEN 'never' WHEN n_rows THEN 'always' ELSE 'sometimes' END"
    )
    return aggregate_rows(log, row_exprs, by=[by]).withColumn(
        "pattern", F.expr(pattern)
    )


def count_rule_violations(log: DataFrame) -> DataFrame:
    """Count the log rows that violate each data quality rule."""

    def any_column_sql(columns: Sequence[str], predicate: str) -> str:
        return "(" + " OR ".join(f"{name} {predicate}" for name in columns) + ")"

    is_song = f"page = {sql_text(SONG_PAGE)}"
    row_rules = {
        "song_incomplete": f"{is_song} AND {any_column_sql(SONG_COLUMNS, 'IS NULL')}",
        "song_on_other_page": f"NOT {is_song} AND {any_column_sql(SONG_COLUMNS, 'IS NOT NULL')}",
        "profile_incomplete": f"has_user AND {any_column_sql(PROFILE_COLUMNS, 'IS NULL')}",
        "profile_without_user": f"NOT has_user AND {any_column_sql(PROFILE_COLUMNS, 'IS NOT NULL')}",
        "before_registration": "ts < registration",
    }
    events = clean_events(log)
    churner_events = join_per_user(events, first_cancellations(events))
    # Duplicate rows violate the same rules, so collapse them into one narrow row with a count.
    flags = (F.expr(condition).alias(rule) for rule, condition in row_rules.items())
    deduplicated = (
        log.withColumn("has_user", has_user())
        .groupBy(event_digest(), *flags)
        .agg(count("*").alias("n"))
    )
    violation_exprs = {rule: f"if({rule}, n, 0)" for rule in row_rules} | {
        "repeated_row": "n - 1"
    }
    checks = [
        (
            deduplicated,
            {
                rule: f"coalesce(sum({expr}), 0)"
                for rule, expr in violation_exprs.items()
            },
        ),
        (churner_events, {"after_cancellation": "count_if(ts > cancelled_ts)"}),
    ]
    return union_all(
        aggregate_rows(
            df,
            (
                {"rule": sql_text(rule), "n_rows": count_sql}
                for rule, count_sql in count_exprs.items()
            ),
        )
        for df, count_exprs in checks
    )


def require_same_schema(train: DataFrame, test: DataFrame) -> None:
    """Raise ``ValueError`` unless both DataFrames have the same column names and types."""
    only_train = sorted(set(train.dtypes) - set(test.dtypes))
    only_test = sorted(set(test.dtypes) - set(train.dtypes))
    if only_train or only_test:
        raise ValueError(
            f"schemas differ: only train has {only_train}, only test has {only_test}"
        )


def validate_feature_files(train: DataFrame, test: DataFrame) -> DataFrame:
    """Report each split's shape, class balance, nulls, rows a model must skip, and train/test user overlap."""
    require_same_schema(train, test)
    known_genders = train.select("gender").distinct().withColumn("is_known", lit(True))
    n_shared = (
        train.select("user_id")
        .intersect(test.select("user_id"))
        .agg(count("*"))
        .scalar()
    )
    null_count_sql = " + ".join(
        f"int({sql_name(name)} IS NULL)" for name in train.columns
    )
    group_counts = (
        union_all(
            [
                train.withColumn("split", lit("train")),
                test.withColumn("split", lit("test")),
            ]
        )
        .groupBy("split", "gender", "churned")
        .agg(count("*").alias("n"), F.sum(F.expr(null_count_sql)).alias("n_null"))
        .join(known_genders, "gender", "left")
    )

    def build_row_exprs(split: str) -> dict[str, str]:
        def sum_sql(column: str, condition: str = "true") -> str:
            return f"coalesce(sum({column}) FILTER (WHERE split = '{split}' AND {condition}), 0)"

        return {
            "split": sql_text(split),
            "n_columns": str(len(train.columns)),
            "n_rows": sum_sql("n"),
            "n_churners": sum_sql("n", "churned = 1"),
            "n_non_churners": sum_sql("n", "churned = 0"),
            "n_null_cells": sum_sql("n_null"),
            "n_unusable": sum_sql("n", "is_known IS NULL"),
        }

    split_stats = aggregate_rows(group_counts, map(build_row_exprs, ("train", "test")))
    return split_stats.withColumn("n_shared_users", n_shared)
