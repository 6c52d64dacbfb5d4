"""Run batch inference on the event log with a saved model to identify listeners at risk of churn."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fadeout.models.classifiers import RISK_THRESHOLD, ChurnModel
from fadeout.operators.cleaning import clean_events
from fadeout.operators.features import feature_matrix
from fadeout.runtime import materialize
from fadeout.sources.event_log import read_log
from fadeout.sources.filesystem import require_absent

logger = logging.getLogger(__name__)

SCORES_SCHEMA = "user_id string, churn_probability double, at_risk boolean"


@dataclass(frozen=True)
class ScoringReport:
    """Counts of listeners scored and of those skipped because of a null or unseen gender."""

    n_scored: int
    n_skipped: int


def score_listeners(
    spark: SparkSession,
    model_path: str,
    log_path: str,
    scores_path: str,
    threshold: float = RISK_THRESHOLD,
) -> ScoringReport:
    """Write churn probabilities for users who have not cancelled, using a saved model without refitting."""
    require_absent(spark, scores_path)
    model = ChurnModel.load(spark, model_path)
    active_listeners = materialize(
        _build_active_listener_features(spark, log_path), "active-listeners"
    )
    model.score(active_listeners).select(
        "user_id",
        col("score").alias("churn_probability"),
        (col("score") > threshold).alias("at_risk"),
    ).write.parquet(scores_path)

    n_skipped = model.encoder.skipped(active_listeners).count()
    report = ScoringReport(active_listeners.count() - n_skipped, n_skipped)
    logger.info("scored %d listeners and skipped %d", report.n_scored, report.n_skipped)
    return report


def explain_listeners(spark: SparkSession, model_path: str, log_path: str) -> DataFrame:
    """Return feature contributions for each :func:`score_listeners` score, using a saved linear model."""
    return ChurnModel.load(spark, model_path).explain(
        _build_active_listener_features(spark, log_path)
    )


def _build_active_listener_features(spark: SparkSession, log_path: str) -> DataFrame:
    return feature_matrix(clean_events(read_log(spark, log_path))).filter("churned = 0")
