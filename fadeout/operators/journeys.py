"""User journey analysis: page transitions, paths to cancellation and cancellation probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from fadeout.operators.absorption import BLOCK_STATES, absorption_probabilities
from fadeout.operators.labels import churners, first_cancellations
from fadeout.operators.skew import join_per_user, with_lead
from fadeout.schema import CANCEL_PAGE, CANCELLATION_PAGE, SESSION_KEY, SONG_PAGE


def session_transitions(events: DataFrame) -> DataFrame:
    """Return each session's page transitions as ``user_id``, ``from_page``, ``to_page`` and ``n_moves``.

    Events are ordered by ``ts``, then page. A session's last event has a null ``to_page``, and
    duplicate events count as self-transitions.
    """
    event_counts = events.groupBy(*SESSION_KEY, "ts", "page").agg(
        count("*").alias("n_events")
    )
    return (
        with_lead(event_counts, SESSION_KEY, "page", "next_page")
        .selectExpr(
            "user_id",
            "page AS from_page",
            "stack(2, next_page, 1L, page, n_events - 1) AS (to_page, n_moves)",
        )
        .filter("n_moves > 0")
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page transitions by churn label, with each one's share of the transitions from its page."""
    n_transitions = F.sum("n_moves").alias("n_moves")
    source_page_window = Window.partitionBy("churned", "from_page")
    return (
        session_transitions(events)
        .filter(col("to_page").isNotNull())
        .groupBy("user_id", "from_page", "to_page")
        .agg(n_transitions)
        .join(churners(events), "user_id", "left")
        .fillna({"churned": 0})
        .groupBy("churned", "from_page", "to_page")
        .agg(n_transitions)
        .withColumn("share", col("n_moves") / F.sum("n_moves").over(source_page_window))
    )


def paths_before_cancellation(events: DataFrame) -> DataFrame:
    """Count churners by the last three pages before their first cancellation.

    Song plays and the cancel page are excluded because they would dominate the results.
    """
    steps = {"third_last_page": 3, "second_last_page": 2, "last_page": 1}
    cancellations = first_cancellations(events)
    actions = events.filter(~col("page").isin(SONG_PAGE, CANCEL_PAGE))
    # Spark applies the rank limit before the shuffle, so each task emits at most three rows per user.
    recency_window = Window.partitionBy("user_id").orderBy(desc("ts"), desc("page"))
    paths = (
        join_per_user(actions, cancellations)
        .filter("ts < cancelled_ts")
        .select("user_id", "ts", "page")
        .distinct()
        .withColumn("step", row_number().over(recency_window))
        .filter(col("step") <= len(steps))
        .groupBy("user_id")
        .agg(
            *(
                expr(f"max(page) FILTER (WHERE step = {step}) AS {name}")
                for name, step in steps.items()
            )
        )
    )
    churner_paths = cancellations.join(paths, "user_id", "left")
    return churner_paths.groupBy(*steps).agg(count("*").alias("n_users"))


def cancellation_probabilities(
    events: DataFrame, block_size: int = BLOCK_STATES
) -> DataFrame:
    """Compute, per page, the probability that a session on it reaches a cancellation before ending.

    The observed transitions form a Markov chain with cancellation and session end as absorbing states.
    """
    transitions = (
        session_transitions(events)
        .groupBy("from_page", "to_page")
        .sum("n_moves")
        .toDF("state", "next", "n_moves")
    )
    probabilities = absorption_probabilities(transitions, CANCELLATION_PAGE, block_size)
    return probabilities.toDF("page", "n_events", "cancel_probability")
