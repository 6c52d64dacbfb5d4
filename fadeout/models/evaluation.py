"""Evaluation metrics for scored DataFrames with ``user_id``, ``churned`` and ``score`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr

from fadeout.functions.frames import aggregate_rows, union_all
from fadeout.operators.distributions import exact_auc
from fadeout.operators.skew import with_position

# Candidate probability thresholds for predicting churn.
THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)


def compute_aucs(
    scored_dfs: Sequence[DataFrame], n_parts: int | None = None
) -> list[float | None]:
    """Compute the exact AUC of each scored DataFrame in one query. See :func:`exact_auc` for ``n_parts``."""
    combined_df = union_all(
        scores.selectExpr(f"{i} AS set_no", "churned", "score")
        for i, scores in enumerate(scored_dfs)
    )
    auc_by_set = dict(
        exact_auc(combined_df, "score", ["set_no"], n_parts)
        .select("set_no", "auc")
        .collect()
    )
    return [auc_by_set.get(i) for i in range(len(scored_dfs))]


def compute_auc(scores: DataFrame) -> float | None:
    """Return the exact AUC of one scored DataFrame, or None if either class has no scores."""
    return compute_aucs([scores])[0]


def threshold_metrics(
    scores: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute true and false positives, precision, recall and F1 when predicting churn above each threshold."""

    def build_metric_exprs(threshold: float) -> dict[str, str]:
        predicted_positives = f"count_if(score > {threshold}D)"
        true_positives = f"count_if(score > {threshold}D AND churned = 1)"
        actual_positives = "count_if(churned = 1)"
        return {
            "threshold": f"{threshold}D",
            "n_users": "count(*)",
            "n_churners": actual_positives,
            "true_positives": true_positives,
            "false_positives": f"{predicted_positives} - {true_positives}",
            "precision": f"try_divide({true_positives}, {predicted_positives})",
            "recall": f"try_divide({true_positives}, {actual_positives})",
            "f1": f"try_divide(2 * {true_positives}, {predicted_positives} + {actual_positives})",
        }

    return aggregate_rows(scores, map(build_metric_exprs, thresholds))


def decile_lift(scores: DataFrame) -> DataFrame:
    """Compute predicted and actual churn per score decile, where decile 1 has the highest risk.

    Lift is a decile's churn rate divided by the overall churn rate. Ties are broken by user id.
    """
    overall_rate = "sum(n_churners) OVER () / sum(n_users) OVER ()"
    return (
        with_position(
            scores.select("user_id", "churned", "score"), [desc("score"), "user_id"]
        )
        .groupBy(expr("int(1 + 10 * position div n_rows) AS decile"))
        .agg(
            count("*").alias("n_users"),
            F.sum("churned").alias("n_churners"),
            avg("score").alias("mean_probability"),
            avg("churned").alias("churn_rate"),
        )
        .withColumn("lift", expr(f"try_divide(churn_rate, {overall_rate})"))
    )
