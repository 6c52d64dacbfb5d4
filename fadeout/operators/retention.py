"""Churn and retention over time and across user segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    grouping,
    product,
    when,
)

from fadeout.functions.aggregates import first_page_ts, has_page, latest_value
from fadeout.functions.text import extract_region
from fadeout.functions.times import DAY_MS, week_start_date, week_index
from fadeout.schema import CANCELLATION_PAGE, SUBMIT_DOWNGRADE_PAGE


def weekly_churn_rate(events: DataFrame) -> DataFrame:
    """Compute weekly active, cancelled and downgraded user counts and churn rate. Weeks start on Monday."""
    return (
        events.groupBy("user_id", week_index().alias("week"))
        .agg(
            has_page(CANCELLATION_PAGE).alias("cancelled"),
            has_page(SUBMIT_DOWNGRADE_PAGE).alias("downgraded"),
        )
        .groupBy(week_start_date(col("week")).alias("week_start"))
        .agg(
            count("*").alias("active_users"),
            F.sum("cancelled").alias("cancelled_users"),
            F.sum("downgraded").alias("downgraded_users"),
            avg("cancelled").alias("churn_rate"),
        )
    )


def churn_rate_by_segment(events: DataFrame) -> DataFrame:
    """Compute churn rates over a cube of the users' latest gender, level and region.

    ``grouped_by`` lists each row's grouping columns, which distinguishes a null value from a subtotal.
    """
    dimensions = ("gender", "level", "region")
    users = (
        events.groupBy("user_id", "gender", "level", "location")
        .agg(F.max("ts").alias("ts"), has_page(CANCELLATION_PAGE).alias("churned"))
        .groupBy("user_id")
        .agg(
            latest_value("gender").alias("gender"),
            latest_value("level").alias("level"),
            extract_region(latest_value("location")).alias("region"),
            F.max("churned").alias("churned"),
        )
    )
    grouping_label = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    return (
        users.cube(*dimensions)
        .agg(
            when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            count("*").alias("n_users"),
            F.sum("churned").alias("n_churners"),
            avg("churned").alias("churn_rate"),
        )
        .select("grouped_by", *dimensions, "n_users", "n_churners", "churn_rate")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of users first seen in the same week."""
    return (
        events.select("user_id", week_index().alias("week"))
        .distinct()
        .withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort", "week")
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
        )
        .select(
            week_start_date(col("cohort")).alias("cohort_week"),
            expr("int(week - cohort) AS weeks_later"),
            "cohort_size",
            "active_users",
            expr("active_users / cohort_size AS retention"),
        )
    )


def survival_curve(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days from a user's first event to cancellation.

    Users who never cancel are censored at the end of the log. The unpartitioned windows process
    only one row per duration.
    """
    end_of_log = events.agg(F.max("ts")).scalar()
    cumulative_window = Window.orderBy("duration_days")
    at_risk_window = Window.orderBy(desc("duration_days"))
    return (
        events.groupBy("user_id")
        .agg(
            F.min("ts").alias("first_ts"),
            first_page_ts(CANCELLATION_PAGE).alias("cancelled_ts"),
        )
        .withColumn(
            "followed_ms", coalesce("cancelled_ts", end_of_log) - col("first_ts")
        )
        .groupBy(expr(f"int(followed_ms div {DAY_MS}) AS duration_days"))
        .agg(count("*").alias("n_users"), count("cancelled_ts").alias("n_cancelled"))
        .select(
            "duration_days",
            F.sum("n_users").over(at_risk_window).alias("n_at_risk"),
            "n_cancelled",
            expr("n_users - n_cancelled AS n_censored"),
        )
        .withColumn(
            "survival",
            product(expr("1 - n_cancelled / n_at_risk")).over(cumulative_window),
        )
    )
