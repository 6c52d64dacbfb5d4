"""Deterministic train/test splitting by user.

Users are assigned to a split by hashing the seed and their ID. The assignment is stable across runs,
row orderings and executor failures, and does not change when the log grows or the user churns, so
training users never leak into a later test set. The hash is independent of the label, so each class
has the same expected split ratio.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, lit, md5, when

from fadeout.functions.aggregates import has_page
from fadeout.functions.frames import aggregate_rows
from fadeout.functions.text import sql_text
from fadeout.schema import CANCELLATION_PAGE

TRAIN_FRACTION = 0.8
SPLIT_SEED = 10
SPLITS = ("train", "test")


def with_split(
    df: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split``, the user's train/test assignment. Works on users or events, without a shuffle."""
    if not 0 < train_share < 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    user_hash = md5(concat(lit(f"{seed}:"), "user_id"))
    threshold = f"{int(train_share * 16**8):08x}"
    return df.withColumn(
        "split", when(user_hash < threshold, "train").otherwise("test")
    )


def count_events_per_user(events: DataFrame) -> DataFrame:
    """Return the churn label and event count for each user."""
    return events.groupBy("user_id").agg(
        has_page(CANCELLATION_PAGE).alias("churned"), count("*").alias("n_events")
    )


def summarize_splits(users: DataFrame) -> DataFrame:
    """Count events, users and labels per split and overall, from users with ``split`` and ``n_events``."""
    predicates = {
        **{split: f"split = {sql_text(split)}" for split in SPLITS},
        "all": "true",
    }
    row_exprs = (
        {
            "split": sql_text(split),
            "n_events": f"coalesce(sum(n_events) FILTER (WHERE {predicate}), 0)",
            "n_users": f"count_if({predicate})",
            "n_churners": f"count_if({predicate} AND churned = 1)",
            "n_non_churners": f"count_if({predicate} AND churned = 0)",
        }
        for split, predicate in predicates.items()
    )
    return aggregate_rows(users, row_exprs)
