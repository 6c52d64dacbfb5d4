"""Select the best classifier family, save its model, and score the test set with the reloaded model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fadeout.models.classifiers import ChurnModel
from fadeout.models.encoding import Encoder, to_feature_matrix
from fadeout.models.evaluation import compute_auc
from fadeout.models.selection import FamilyResult, select_family
from fadeout.operators.profiling import require_same_schema
from fadeout.plans.reports import log_table
from fadeout.sources.filesystem import require_absent

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BestFamilyReport:
    """Results per family, plus the best model's ``scores`` and AUC on the test users it can score."""

    families: list[FamilyResult]
    scores: DataFrame
    test_auc: float | None
    n_skipped: int


def score_with_best_family(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str,
    id_column: str = "user_id",
    label_column: str = "churned",
) -> BestFamilyReport:
    """Save and evaluate the model with the best cross-validated AUC. Selection and fitting use only training data."""
    require_absent(spark, model_path)
    train, test = (
        to_feature_matrix(spark.read.parquet(path), id_column, label_column)
        for path in (train_path, test_path)
    )
    require_same_schema(train, test)
    encoder = Encoder.fit(train)
    families, best_model = select_family(encoder, encoder.training_rows(train))
    best_model.save(spark, model_path)

    saved_model = ChurnModel.load(spark, model_path)
    model_name = next(family.model for family in families if family.is_best)
    scores = saved_model.predict(test, saved_model.even_odds, "score")
    scores = scores.select(
        "user_id", "churned", lit(model_name).alias("model"), "score", "prediction"
    )
    report = BestFamilyReport(
        families, scores, compute_auc(scores), saved_model.encoder.skipped(test).count()
    )
    log_table(logger, "model families", families)
    logger.info(
        "test AUC of %s: %s; skipped %d test users",
        model_name,
        report.test_auc,
        report.n_skipped,
    )
    return report
