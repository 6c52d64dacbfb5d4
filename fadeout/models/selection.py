"""Model selection and hyperparameter tuning by cross-validated AUC.

All candidates share the same folds and cached vectors, and are fitted concurrently as executor memory
allows. The shared rows are cached on disk in columnar format to leave that memory free for training.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from fadeout.functions.frames import union_all
from fadeout.models.classifiers import (
    FAMILIES,
    ChurnModel,
    fit_classifier,
    build_logistic_regression,
    with_score,
)
from fadeout.models.encoding import N_FOLDS, Encoder, partitions_for
from fadeout.models.evaluation import THRESHOLDS, compute_aucs, threshold_metrics
from fadeout.runtime import cached, map_concurrently

# Hyperparameter grid for logistic regression, searched together with the thresholds.
ITERATION_LIMITS = (100, 200, 300)
PENALTIES = (0.001, 0.01, 0.1, 1.0, 3.0, 5.0)
# AUC converges long before the coefficients do, and not every penalty can reach a tighter tolerance.
SEARCH_TOLERANCE = 1e-6
REFIT_TOLERANCE = 1e-7

FINE_THRESHOLDS = tuple(percent / 100 for percent in range(5, 100, 5))


@dataclass(frozen=True)
class CrossValidationResult:
    """Mean validation AUC, training AUC and fitted models for one estimator."""

    cv_auc: float | None = None
    train_auc: float | None = None
    fits: tuple[Model, ...] = ()


class FamilyResult(NamedTuple):
    """Cross-validation metrics for one classifier family."""

    model: str
    cv_auc: float | None
    train_auc: float | None
    is_best: bool


class GridPointResult(NamedTuple):
    """How one setting of the logistic regression did."""

    max_iter: int
    reg_param: float
    threshold: float
    cv_auc: float | None
    is_best: bool


@dataclass(frozen=True)
class TuningResult:
    """Grid search results, with the best model refitted on all training rows."""

    grid: list[GridPointResult]
    best: GridPointResult
    model: ChurnModel


def cross_validate(
    encoder: Encoder,
    rows: DataFrame,
    estimators: Sequence[Estimator],
    with_train_auc: bool = True,
) -> list[CrossValidationResult]:
    """Cross-validate estimators on the output of :meth:`Encoder.training_rows`.

    A fold that lacks either label has no AUC and is excluded from the mean.
    """
    if not estimators or not encoder.has_both_labels:
        return [CrossValidationResult()] * len(estimators)
    # A trial is an (estimator index, held-out fold) pair. A fold of None trains and evaluates on all rows.
    folds = [*range(N_FOLDS), None] if with_train_auc else range(N_FOLDS)
    trials = list(product(range(len(estimators)), folds))
    results = map_concurrently(
        rows.sparkSession,
        lambda trial: _fit_and_score_fold(
            encoder, rows, estimators[trial[0]], trial[1]
        ),
        trials,
    )
    models = dict(zip(trials, (model for model, _ in results)))
    aucs = dict(
        zip(
            trials,
            compute_aucs(
                [scores for _, scores in results], partitions_for(encoder.n_usable)
            ),
        )
    )

    def build_result(index: int) -> CrossValidationResult:
        fold_aucs = [
            aucs[index, fold]
            for fold in range(N_FOLDS)
            if aucs[index, fold] is not None
        ]
        return CrossValidationResult(
            cv_auc=fmean(fold_aucs) if fold_aucs else None,
            train_auc=aucs.get((index, None)),
            fits=tuple(models[index, fold] for fold in folds),
        )

    return [build_result(index) for index in range(len(estimators))]


def _fit_and_score_fold(
    encoder: Encoder, rows: DataFrame, estimator: Estimator, fold: int | None
) -> tuple[Model, DataFrame]:
    """Fit on the other folds and score the held-out fold. If ``fold`` is None, use all rows for both."""
    train, validation = rows, rows
    if fold is not None:
        train = rows.filter(f"fold != {fold}")
        validation = rows.filter(f"fold = {fold}")
    model = fit_classifier(encoder, train, estimator.copy())
    return model, with_score(model, validation)


def select_family(
    encoder: Encoder, rows: DataFrame
) -> tuple[list[FamilyResult], ChurnModel]:
    """Return each family's AUC and the model with the best cross-validated AUC, fitted on all rows."""
    with cached(rows, StorageLevel.DISK_ONLY):
        # Run families concurrently, so slow ones start immediately and fast ones are evaluated in the meantime.
        cv_results = map_concurrently(
            rows.sparkSession,
            lambda factory: cross_validate(encoder, rows, [factory()])[0],
            FAMILIES.values(),
        )
    best_index = _best_auc_index([cv_result.cv_auc for cv_result in cv_results])
    results = [
        FamilyResult(name, cv_result.cv_auc, cv_result.train_auc, index == best_index)
        for index, (name, cv_result) in enumerate(zip(FAMILIES, cv_results))
    ]
    return results, ChurnModel(
        encoder, cv_results[best_index].fits[-1] if encoder.has_both_labels else None
    )


def compare_families(encoder: Encoder, rows: DataFrame) -> list[FamilyResult]:
    """Return each classifier family's AUC, flagging the best."""
    return select_family(encoder, rows)[0]


def tune_logistic(
    encoder: Encoder,
    rows: DataFrame,
    iteration_limits: Sequence[int] = ITERATION_LIMITS,
    penalties: Sequence[float] = PENALTIES,
    thresholds: Sequence[float] = THRESHOLDS,
) -> TuningResult:
    """Run a grid search, breaking ties by lowest iteration limit, then penalty, then threshold.

    Redundant fits are skipped: the threshold does not affect the AUC, and neither does a higher
    iteration limit once all folds have converged below a lower one.
    """
    cv_aucs, latest_results, unconverged = {}, {}, list(penalties)
    with cached(rows, StorageLevel.DISK_ONLY):
        for max_iter in sorted(iteration_limits):
            estimators = [
                build_logistic_regression(penalty, max_iter, SEARCH_TOLERANCE)
                for penalty in unconverged
            ]
            latest_results.update(
                zip(
                    unconverged,
                    cross_validate(encoder, rows, estimators, with_train_auc=False),
                )
            )
            cv_aucs.update(
                {
                    (max_iter, penalty): latest_results[penalty].cv_auc
                    for penalty in penalties
                }
            )
            unconverged = [
                penalty
                for penalty in unconverged
                if any(
                    model.summary.totalIterations >= max_iter
                    for model in latest_results[penalty].fits
                )
            ]

    param_grid = sorted(product(iteration_limits, penalties, thresholds))
    aucs = [cv_aucs[max_iter, penalty] for max_iter, penalty, _ in param_grid]
    best_index = _best_auc_index(aucs)
    results = [
        GridPointResult(*params, aucs[index], index == best_index)
        for index, params in enumerate(param_grid)
    ]
    best = results[best_index]
    estimator = build_logistic_regression(
        best.reg_param, best.max_iter, REFIT_TOLERANCE
    )
    best_model = (
        fit_classifier(encoder, rows, estimator) if encoder.has_both_labels else None
    )
    return TuningResult(results, best, ChurnModel(encoder, best_model))


def tune_threshold(
    encoder: Encoder, rows: DataFrame, thresholds: Sequence[float] = FINE_THRESHOLDS
) -> DataFrame:
    """Compute the final model's precision, recall and F1 at each threshold, flagging the best F1.

    Uses out-of-fold predictions on the training set, because AUC is independent of the threshold
    and tuning on the test set would inflate the model's metrics.
    """
    scores = with_score(None, rows)
    if encoder.has_both_labels:
        fold_results = map_concurrently(
            rows.sparkSession,
            partial(_fit_and_score_fold, encoder, rows, build_logistic_regression()),
            range(N_FOLDS),
        )
        scores = union_all(fold_scores for _, fold_scores in fold_results)
    metrics = threshold_metrics(scores, thresholds)
    return metrics.selectExpr(
        "*", "row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best"
    )


def _best_auc_index(aucs: Sequence[float | None]) -> int:
    return max(
        range(len(aucs)), key=lambda index: -1 if aucs[index] is None else aucs[index]
    )
