"""Training pipeline: validate the feature files, compare and tune models, and evaluate the final model."""

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fadeout.models.classifiers import ChurnModel, fit_classifier
from fadeout.models.encoding import Encoder, to_feature_matrix
from fadeout.models.evaluation import compute_auc
from fadeout.models.selection import (
    FamilyResult,
    GridPointResult,
    compare_families,
    tune_logistic,
)
from fadeout.operators.profiling import require_same_schema, validate_feature_files
from fadeout.plans.reports import collect_records, log_table
from fadeout.runtime import cached, run_concurrently
from fadeout.sources.filesystem import require_absent

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """File validation results, AUC per model family, tuning results and the final test AUC."""

    files: dict[str, dict]
    families: list[FamilyResult]
    tuned: GridPointResult
    tuned_coefficients: dict[str, float | None]
    test_auc: float | None

    @property
    def best_family(self) -> FamilyResult:
        """The model family with the highest cross-validated AUC."""
        return next(family for family in self.families if family.is_best)

    def log(self) -> None:
        """Log the full report."""
        file_rows = [{"file": split, **checks} for split, checks in self.files.items()]
        coef_rows = [
            {"input": name, "coefficient": value}
            for name, value in self.tuned_coefficients.items()
        ]
        log_table(logger, "feature files", file_rows)
        log_table(logger, "model families", self.families)
        log_table(logger, "tuned logistic regression", [self.tuned])
        log_table(logger, "its coefficients", coef_rows)
        logger.info("test AUC of the final model: %s", self.test_auc)


def train_churn_model(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str | None = None,
    id_column: str = "user_id",
    label_column: str = "churned",
) -> TrainingReport:
    """Check both files, compare six families, tune the logistic regression, and test the final model.

    Comparison and tuning only inform. The final model keeps its fixed settings, so that scores do
    not change their meaning from one run to the next. The test file influences nothing fitted.
    """
    if model_path:
        require_absent(spark, model_path)
    train_df, test_df = (
        to_feature_matrix(spark.read.parquet(path), id_column, label_column)
        for path in (train_path, test_path)
    )
    require_same_schema(train_df, test_df)
    encoder = Encoder.fit(train_df)
    encoded_df = encoder.training_rows(train_df)

    def fit_and_evaluate() -> tuple[ChurnModel, float | None]:
        model = ChurnModel(
            encoder,
            fit_classifier(encoder, encoded_df) if encoder.has_both_labels else None,
        )
        return model, compute_auc(model.score(test_df))

    with cached(encoded_df, StorageLevel.DISK_ONLY):
        family_results, tuning, (final_model, test_auc), file_checks = run_concurrently(
            spark,
            [
                lambda: compare_families(encoder, encoded_df),
                lambda: tune_logistic(encoder, encoded_df),
                fit_and_evaluate,
                lambda: _validate_files(train_df, test_df),
            ],
        )
    if model_path:
        final_model.save(spark, model_path)

    report = TrainingReport(
        file_checks, family_results, tuning.best, tuning.model.coefficients(), test_auc
    )
    report.log()
    return report


def _validate_files(train_df: DataFrame, test_df: DataFrame) -> dict[str, dict]:
    checks = {
        check.pop("split"): check
        for check in collect_records(validate_feature_files(train_df, test_df))
    }
    return {
        split: {"n_users": df.select("user_id").distinct().count(), **checks[split]}
        for split, df in (("train", train_df), ("test", test_df))
    }
