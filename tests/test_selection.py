"""Tests for cross-validation, hyperparameter tuning and the training job."""

import time
from itertools import product

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LogisticRegression

from fadeout import runtime
from fadeout.models import encoding, selection
from fadeout.models.classifiers import FAMILIES, ChurnModel, build_logistic_regression
from fadeout.models.encoding import N_FOLDS, Encoder
from fadeout.models.evaluation import compute_auc
from fadeout.plans.training import train_churn_model
from fadeout.queries import inputs, modelling
from fadeout.runtime import map_concurrently
from fadeout.schema import FEATURES
from fadeout.sources.tables import table_path
from tests import brute_force
from tests.brute_force import (
    fit_logistic,
    logistic_scores,
    pairwise_auc,
    read_files,
    sigmoid,
)
from tests.support import (
    assert_columns,
    make_feature_matrix_df,
    count_shuffle_write_rows,
    make_user,
)


@pytest.fixture(scope="module")
def training(spark, awkward_dir):
    train = inputs.read_train_file(spark, awkward_dir)
    encoder = Encoder.fit(train)
    return encoder, encoder.training_rows(train)


def score_held_out_folds(rows, penalty):
    """Yield each fold's labels and out-of-fold scores from a brute-force fit on the other folds."""
    x, y, fold = map(
        np.array, zip(*((row.inputs, row.churned, row.fold) for row in rows))
    )
    for i in range(N_FOLDS):
        intercept, coefficients = fit_logistic(x[fold != i], y[fold != i], penalty)
        yield y[fold == i], sigmoid(intercept + x[fold == i] @ coefficients)


def brute_force_cv_auc(rows, penalty):
    return np.mean(
        [pairwise_auc(*fold) for fold in score_held_out_folds(rows, penalty)]
    )


def test_folds_are_stratified_by_label(training):
    encoder, train_df = training
    fold_counts = train_df.groupBy("churned", "fold").count().collect()
    assert len(fold_counts) == 2 * N_FOLDS
    assert all(
        abs(n - encoder.class_size(churned) / N_FOLDS) < 1
        for churned, _, n in fold_counts
    )


@pytest.mark.parametrize("n_partitions", [1, 4, 16])
def test_folds_and_cv_auc_are_independent_of_partitioning(
    spark, awkward_dir, training, monkeypatch, n_partitions
):
    encoder = training[0]
    baseline_rows = training[1].collect()
    monkeypatch.setattr(encoding, "partitions_for", lambda n_rows: n_partitions)
    train_df = encoder.training_rows(
        inputs.read_train_file(spark, awkward_dir).repartition(n_partitions)
    )
    assert train_df.rdd.getNumPartitions() == n_partitions
    assert dict(train_df.select("user_id", "fold").collect()) == {
        row.user_id: row.fold for row in baseline_rows
    }
    (cv_result,) = selection.cross_validate(
        encoder, train_df, [build_logistic_regression()], with_train_auc=False
    )
    assert cv_result.cv_auc == pytest.approx(brute_force_cv_auc(baseline_rows, 0.01))


@pytest.mark.parametrize("room, n_at_once", [(0.5, 1), (2.5, 2)])
def test_fit_concurrency_is_limited_by_memory(
    spark, training, monkeypatch, room, n_at_once
):
    encoder, train_df = training
    assert 2**30 < runtime.cache_bytes(spark) < 6 * 2**30
    model = build_logistic_regression(max_iterations=1).fit(train_df)
    active_fits = []
    concurrency_samples = []

    def slow_fit(estimator, dataset):
        active_fits.append(dataset)
        concurrency_samples.append(len(active_fits))
        time.sleep(1)
        active_fits.pop()
        return model

    monkeypatch.setattr(LogisticRegression, "_fit", slow_fit)
    monkeypatch.setattr(runtime, "cache_bytes", lambda spark: room * encoder.fit_bytes)
    selection.cross_validate(
        encoder, train_df, [build_logistic_regression()], with_train_auc=False
    )
    assert len(concurrency_samples) == N_FOLDS and max(concurrency_samples) == n_at_once


def test_linear_svc_fits_all_cached_rows_in_few_partitions(
    spark, awkward_dir, training, monkeypatch
):
    monkeypatch.setattr(encoding, "partitions_for", lambda n_rows: 12)
    encoder = training[0]
    original_fit = LinearSVC._fit
    fit_calls = []
    train_df = encoder.training_rows(inputs.read_train_file(spark, awkward_dir))

    def spy_fit(estimator, dataset):
        fit_calls.append(
            (dataset.count(), dataset.rdd.getNumPartitions(), train_df.storageLevel)
        )
        return original_fit(estimator, dataset)

    monkeypatch.setattr(LinearSVC, "_fit", spy_fit)
    monkeypatch.setattr(
        selection, "FAMILIES", {"linear svc": lambda: LinearSVC(maxIter=2)}
    )
    selection.select_family(encoder, train_df)
    assert sum(n_rows for n_rows, *_ in fit_calls) == N_FOLDS * encoder.n_usable
    assert (
        all(layout == [4, StorageLevel.DISK_ONLY] for _, *layout in fit_calls)
        and train_df.storageLevel == StorageLevel.NONE
    )


def test_auc_is_exact_without_shuffling_one_row_per_score(spark):
    scores = spark.range(0, 6000, 1, 3).selectExpr(
        "int(id % 7 < 2) AS churned", "1 + id * 31 % 5003 / 1e6 AS score"
    )
    actual, scores_pdf = [], scores.toPandas()
    assert (
        count_shuffle_write_rows(spark, lambda: actual.append(compute_auc(scores)))
        < len(scores_pdf) / 10
    )
    assert actual == [
        pytest.approx(pairwise_auc(scores_pdf.churned, scores_pdf.score), abs=1e-12)
    ]


def test_tuned_coefficients_match_fit_with_best_penalty(spark, awkward_dir, training):
    rows = training[1].collect()
    aucs = {
        penalty: brute_force_cv_auc(rows, penalty) for penalty in selection.PENALTIES
    }
    best_penalty = max(aucs, key=aucs.get)
    train = read_files(awkward_dir)[0]
    valid_users, x = brute_force.inputs(train, train)
    intercept, weights = fit_logistic(x, valid_users.churned.to_numpy(), best_penalty)
    actual = modelling.tuned_coefficients(spark, awkward_dir).orderBy("place").collect()
    assert dict(row[:2] for row in actual) == pytest.approx(
        dict(zip([*FEATURES, "gender"], weights)), abs=1e-3
    )
    assert actual == sorted(
        actual, key=lambda row: (-abs(row.coefficient), row.feature)
    )
    assert all(
        row[3:]
        == pytest.approx(
            (intercept, 100, best_penalty, 0.3, aucs[best_penalty]), abs=1e-3
        )
        for row in actual
    )


def test_selection_queries_agree_on_best_family(spark, awkward_dir):
    queries = (
        modelling.compare_model_families,
        modelling.train_churn_model,
        modelling.score_best_family,
    )
    families, summary, scores = map_concurrently(
        spark, lambda query: query(spark, awkward_dir), queries
    )
    assert_columns(
        families, "model string, cv_auc double, train_auc double, is_best boolean"
    )
    assert_columns(
        scores,
        "user_id string, churned bigint, model string, score double, prediction int",
    )
    assert_columns(
        summary,
        "n_train bigint, n_test bigint, n_skipped bigint, best_family string, best_family_cv_auc double, "
        "tuned_max_iter int, tuned_reg_param double, tuned_cv_auc double, test_auc double",
    )
    train, test = read_files(awkward_dir)
    test_scores = logistic_scores(train, test)
    n_train = train.gender.count()
    (best,), (summary,), scores = (
        families.where("is_best").collect(),
        summary.collect(),
        scores.collect(),
    )
    assert summary[:4] == (
        n_train,
        len(test_scores),
        len(train) + len(test) - n_train - len(test_scores),
        best.model,
    )
    assert summary.best_family_cv_auc == pytest.approx(best.cv_auc)
    assert summary.test_auc == pytest.approx(
        pairwise_auc(test_scores.churned, test_scores.score)
    )

    reference_model = ChurnModel.fit(
        inputs.read_train_file(spark, awkward_dir), FAMILIES[best.model]()
    )
    expected = dict(
        reference_model.score(inputs.test_file(spark, awkward_dir))
        .select("user_id", "score")
        .collect()
    )
    assert {row.user_id: row.score for row in scores} == pytest.approx(expected)
    threshold = 0 if best.model == "linear svc" else 0.5
    assert all(
        row.model == best.model and row.prediction == (row.score > threshold)
        for row in scores
    )


def test_grid_search_matches_brute_force_cross_validation(spark, awkward_dir, training):
    rows = training[1].collect()
    expected = {
        penalty: brute_force_cv_auc(rows, penalty) for penalty in selection.PENALTIES
    }
    grid = sorted(modelling.tune_logistic(spark, awkward_dir).collect())
    thresholds = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
    assert [point[:3] for point in grid] == list(
        product((100, 200, 300), expected, thresholds)
    )
    assert all(
        point.cv_auc == pytest.approx(expected[point.reg_param]) for point in grid
    )
    assert [point for point in grid if point.is_best] == [
        max(grid, key=lambda point: point.cv_auc)
    ]


def test_unconverged_model_is_refitted_with_next_max_iter(training):
    tuning = selection.tune_logistic(
        *training, (1, 100), penalties=[0.001], thresholds=[0.5]
    )
    unconverged, converged = tuning.grid
    assert unconverged.cv_auc != converged.cv_auc
    assert converged.cv_auc == pytest.approx(
        brute_force_cv_auc(training[1].collect(), 0.001)
    )
    assert tuning.model.classifier.getMaxIter() == tuning.best.max_iter


def test_best_threshold_maximizes_out_of_fold_f1(spark, awkward_dir, training):
    labels, scores = map(
        np.concatenate, zip(*score_held_out_folds(training[1].collect(), 0.01))
    )
    actual = sorted(modelling.tune_threshold(spark, awkward_dir).collect())
    assert len(actual) == 19
    for row in actual:
        flagged_labels = labels[scores > row.threshold]
        assert row.f1 == pytest.approx(
            2 * flagged_labels.sum() / (len(flagged_labels) + labels.sum())
        )
    assert [row for row in actual if row.is_best] == [
        max(actual, key=lambda row: row.f1)
    ]


def test_falls_back_to_first_family_when_too_few_users_to_cross_validate(spark):
    train = make_feature_matrix_df(
        spark, [make_user("a", 0), make_user("b", 1, num_of_upgrades_submitted=1)]
    )
    encoder = Encoder.fit(train)
    results = selection.compare_families(encoder, encoder.training_rows(train))
    assert [result.cv_auc for result in results] == [None] * 6
    assert [result.is_best for result in results] == [True] + [False] * 5


def test_training_job_reports_every_step(spark, tmp_path, sample_dir, caplog):
    caplog.set_level("INFO", "fadeout")
    paths = (table_path(sample_dir, name) for name in ("churn_train", "churn_test"))
    report = train_churn_model(spark, *paths, model_path=f"{tmp_path}/model")

    train, test = read_files(sample_dir)
    test_scores = logistic_scores(train, test)
    unregularized_scores = logistic_scores(train, train, penalty=0)
    assert report.test_auc == pytest.approx(
        pairwise_auc(test_scores.churned, test_scores.score), abs=1e-5
    )
    assert report.files["train"]["n_users"] == train.user_id.nunique()
    assert report.files["test"]["n_unusable"] == len(test) - len(test_scores)
    assert [family.model for family in report.families] == list(FAMILIES)
    assert report.best_family == max(report.families, key=lambda family: family.cv_auc)

    def compute_test_auc(estimator_factory):
        model = ChurnModel.fit(
            inputs.read_train_file(spark, sample_dir), estimator_factory()
        )
        return compute_auc(model.score(inputs.test_file(spark, sample_dir)))

    test_aucs = map_concurrently(spark, compute_test_auc, FAMILIES.values())
    assert [family.cv_auc for family in report.families] == pytest.approx(
        test_aucs, abs=0.08
    )
    expected = pairwise_auc(unregularized_scores.churned, unregularized_scores.score)
    assert report.families[0].train_auc == pytest.approx(expected, abs=1e-4)
    assert len(report.tuned_coefficients) == 19
    assert all(
        text in caplog.text
        for text in (*FAMILIES, "cv_auc", "reg_param", "n_null_cells")
    )
    assert ChurnModel.load(spark, f"{tmp_path}/model").classifier.getRegParam() == 0.01
