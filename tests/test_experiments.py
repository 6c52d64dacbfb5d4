"""Tests for resampling and the experiments built on the final model."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from fadeout.functions.times import DAY_MS
from fadeout.models import experiments, resampling
from fadeout.models.encoding import Encoder
from fadeout.models.neighbours import with_neighbours
from fadeout.queries import churn_sql, features_sql, inputs, modelling, shared_sql
from fadeout.schema import FEATURES
from tests import awkward, brute_force
from tests.brute_force import logistic_scores, pairwise_auc, read_files
from tests.support import START_TS_MS, event, make_events_df, run_sql


@pytest.fixture(scope="module")
def shuffled(spark, awkward_dir):
    train_df = inputs.read_train_file(spark, awkward_dir)
    encoder = Encoder.fit(train_df)
    return resampling.shuffle_by_class(train_df, encoder), encoder


def compute_auc(scores):
    return pairwise_auc(scores.churned, scores.score)


def run_sql_to_pandas(query, data_dir):
    columns, rows = run_sql(query, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def collect_feature_vectors(df, label):
    return [tuple(row.inputs) for row in df.where(f"churned = {label}").collect()]


@pytest.mark.parametrize(
    "remedy, size",
    [(resampling.downsample, min), (resampling.upsample, max), (resampling.smote, max)],
)
def test_resampling_balances_classes(shuffled, remedy, size):
    expected = size(shuffled[1].label_counts.values())
    assert dict(remedy(*shuffled).groupBy("churned").count().collect()) == {
        0: expected,
        1: expected,
    }


def test_upsampling_preserves_distinct_rows(shuffled):
    assert set(collect_feature_vectors(resampling.upsample(*shuffled), 1)) == set(
        collect_feature_vectors(shuffled[0], 1)
    )


def test_smote_interpolates_between_neighbours(shuffled):
    original = collect_feature_vectors(shuffled[0], 1)
    balanced_df = resampling.smote(*shuffled)
    synthetic = list(
        (
            Counter(collect_feature_vectors(balanced_df, 1)) - Counter(original)
        ).elements()
    )
    assert len(synthetic) == shuffled[1].class_size(0) - len(original)

    original = np.array(original)
    nearest_indices = np.linalg.norm(
        original[:, None] - original[None], axis=2
    ).argsort(axis=1)
    neighbours = original[nearest_indices[:, 1:6]]
    direct_dist = np.linalg.norm(neighbours - original[:, None], axis=2)
    for point in np.array(synthetic):
        dist_via_point = np.linalg.norm(original - point, axis=1)[
            :, None
        ] + np.linalg.norm(neighbours - point, axis=2)
        assert (dist_via_point - direct_dist).min() < 1e-9


@pytest.mark.parametrize("block_rows, floor", [(500, 0.95), (50, 0.75)])
def test_approximate_knn_meets_minimum_recall_across_blocks(
    spark, sample_dir, block_rows, floor
):
    train_df = inputs.read_train_file(spark, sample_dir)
    df = resampling.shuffle_by_class(train_df, Encoder.fit(train_df)).selectExpr(
        "2 * position + churned row_no", "inputs"
    )
    actual = with_neighbours(df, seed=1, block_rows=block_rows).collect()
    points = np.array([row.inputs for row in actual])
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points
    ]
    hits = sum(
        nbr.distance <= radius + 1e-12
        for row, radius in zip(actual, kth_distances)
        for nbr in row.neighbours
    )
    assert all(
        len({nbr.row_no for nbr in row.neighbours} - {row.row_no}) == 5
        for row in actual
    )
    assert len(actual) > 7 * block_rows and hits / (5 * len(actual)) >= floor


def test_resampling_improves_recall_with_similar_auc(spark, sample_dir):
    scores = logistic_scores(*read_files(sample_dir))
    results = {
        r.remedy: r
        for r in modelling.compare_imbalance_remedies(spark, sample_dir).collect()
    }
    baseline = results.pop("none")
    assert baseline.test_auc == pytest.approx(compute_auc(scores), abs=1e-4)
    assert baseline.test_recall == pytest.approx(
        (scores[scores.churned == 1].score > 0.5).mean()
    )
    assert results.keys() == {"downsample", "upsample", "smote"}
    for row in results.values():
        assert row.train_churners == row.train_non_churners
        assert row.test_auc == pytest.approx(baseline.test_auc, abs=0.02)
        assert row.test_recall > baseline.test_recall


def test_stratified_samples_are_nested(shuffled):
    small, large = (
        set(collect_feature_vectors(resampling.stratified_sample(shuffled[0], n), 1))
        for n in (10, 25)
    )
    assert small < large


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_learning_curve_matches_final_model_on_full_training_set(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train, test = read_files(data_dir)
    class_counts = brute_force.inputs(train, train)[0].churned.value_counts()
    curve = sorted(modelling.learning_curve(spark, data_dir).collect())
    expected = [
        (pct, sum(math.ceil(n * pct / 100) for n in class_counts))
        for pct in (10, 25, 50, 100)
    ]
    assert [row[:2] for row in curve] == expected
    final_aucs = [compute_auc(logistic_scores(train, users)) for users in (train, test)]
    assert curve[-1][2:] == pytest.approx(final_aucs, abs=1e-4)


def test_tree_importance_ranks_informative_features_highest(spark, tmp_path):
    # With only a few hundred users, the later boosted trees would mostly fit noise.
    data_dir = awkward.write_tables(
        tmp_path, churn_train=awkward.random_users(3000, seed=9)
    )
    importances = modelling.tree_feature_importance(spark, data_dir).toPandas()
    informative_features = {
        "avg_num_of_adverts_per_session",
        "avg_num_of_thumbs_up_per_session",
    }
    assert importances.model.nunique() == 2
    for _, ranking in importances.groupby("model"):
        assert len(ranking) == 19 and ranking.importance.sum() == pytest.approx(1)
        assert set(ranking[ranking.place <= 2].feature) == informative_features


def test_time_feature_gain_is_evaluated_with_final_model(spark, sample_dir):
    time_features = run_sql_to_pandas(features_sql.TIME_FEATURES, sample_dir).fillna(0)
    users = (
        run_sql_to_pandas(features_sql.FEATURE_MATRIX, sample_dir)
        .dropna()
        .merge(time_features)
    )
    feature_sets = {
        "base": FEATURES,
        "with_time": [*FEATURES, *time_features.columns[1:]],
    }
    actual = modelling.time_feature_gain(spark, sample_dir).collect()
    assert [row.feature_set for row in actual] == list(feature_sets)
    for row in actual:
        expected = compute_auc(
            logistic_scores(users, users, features=feature_sets[row.feature_set])
        )
        assert (row.n_users, row.train_auc) == (
            len(users),
            pytest.approx(expected, abs=1e-3),
        )
        assert 0.5 < row.cv_auc < row.train_auc


def test_backtest_matches_brute_force_reference(spark, sample_dir):
    examples = run_sql_to_pandas(
        f"""WITH {shared_sql.EVENTS_CTE}, horizon AS ({churn_sql.HORIZON_LABELS}),
        known AS (FROM horizon JOIN events USING (user_id) WHERE {shared_sql.EVENT_DATE} < cutoff)
        SELECT * REPLACE (churns_soon AS churned)
        FROM ({shared_sql.feature_matrix_sql("known", "cutoff, user_id")}) JOIN horizon USING (cutoff, user_id)""",
        sample_dir,
    )
    by_cutoff = dict(list(examples.groupby("cutoff")))
    expected = {}
    for cutoff, test in by_cutoff.items():
        if (train := by_cutoff.get(cutoff - timedelta(14))) is not None:
            scores = logistic_scores(train, test)
            auc = pytest.approx(compute_auc(scores), abs=2e-3)
            expected[cutoff] = (
                train.gender.count(),
                len(scores),
                scores.churned.sum(),
                auc,
            )
    actual = modelling.backtest_churn_model(spark, sample_dir).collect()
    assert len(expected) > 3 and {row.cutoff: row[1:] for row in actual} == expected


def test_experiments_without_churners_report_counts_and_null_auc(spark):
    gender_by_user = {"a": "F", "b": "M", "unknown": None}
    events = [
        event(user_id, START_TS_MS, gender=gender)
        for user_id, gender in gender_by_user.items()
    ]
    events += [
        event("unseen", START_TS_MS + 15 * DAY_MS, gender="X"),
        event("a", START_TS_MS + 35 * DAY_MS),
    ]
    events_df = make_events_df(spark, events)
    assert [row[1:] for row in experiments.backtest(events_df).collect()] == [
        (2, 2, 0, None)
    ]
    assert {row[1:] for row in experiments.time_feature_gain(events_df).collect()} == {
        (3, None, None)
    }
