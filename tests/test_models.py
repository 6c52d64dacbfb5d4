"""Validate fitted models against brute-force fits, or on held-out users where no closed form exists."""

import numpy as np
import pytest

from fadeout.functions.frames import create_report_df
from fadeout.models import evaluation, segments
from fadeout.models.classifiers import FAMILIES, ChurnModel
from fadeout.models.encoding import Encoder, to_feature_matrix
from fadeout.operators.features import feature_matrix
from fadeout.plans.scoring import score_listeners
from fadeout.queries import inputs, modelling
from fadeout.schema import COUNT_FEATURES, FEATURES, MEAN_FEATURES
from fadeout.sources.tables import table_path
from tests import awkward, brute_force
from tests.brute_force import logistic_scores, pairwise_auc, read_files
from tests.support import (
    assert_columns,
    make_feature_matrix_df,
    collect_sorted_rows,
    make_user,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_values_by_user(users, column):
    return dict(zip(users.user_id, users[column]))


def test_feature_vector_order_is_counts_means_gender(spark, awkward_dir):
    train, test = read_files(awkward_dir)
    feature_order = [*COUNT_FEATURES, *MEAN_FEATURES]
    encoder = Encoder.fit(inputs.read_train_file(spark, awkward_dir))
    scaled = encoder.scale(inputs.test_file(spark, awkward_dir))
    actual = dict(scaled.select("user_id", "features").collect())
    valid_users, expected = brute_force.inputs(train, test, feature_order)
    assert encoder.input_names == [*feature_order, "gender"] and actual.keys() == set(
        valid_users.user_id
    )
    np.testing.assert_allclose(
        [actual[user_id].toArray() for user_id in valid_users.user_id], expected
    )


def test_category_frequency_ties_are_broken_by_code_point(spark):
    genders = ["it's \\", "\U0001f3b5", "\uff5e", "", "${spark.master}"]
    train = make_feature_matrix_df(
        spark, (make_user(str(i), 1, gender) for i, gender in enumerate(genders))
    )
    scaled = Encoder.fit(train).scale(train).orderBy("gender_indexed")
    assert [row.gender for row in scaled.collect()] == sorted(genders)


def test_high_cardinality_encoder_save_load_round_trip(spark, tmp_path, either_join):
    genders = [f"g{i:04}" for i in range(5000)]
    train = make_feature_matrix_df(
        spark,
        (
            make_user(str(i), i % 2, name)
            for i, name in enumerate(genders + genders[-1:] * 99)
        ),
    )
    Encoder.fit(train).save(spark, str(tmp_path))
    scaled = (
        Encoder.load(spark, str(tmp_path))
        .scale(train)
        .select("gender", "gender_indexed")
        .collect()
    )
    assert len(scaled) == 5099 and dict(scaled) == {
        name: (i + 1) % 5000 for i, name in enumerate(genders)
    }


def test_id_and_label_are_excluded_from_features_regardless_of_name(spark):
    df = create_report_df(
        spark, [("a", 1, 2.0)], "userId string, gone int, churned double"
    )
    assert Encoder.fit(to_feature_matrix(df, "userId", "gone")).input_names == [
        "churned_input"
    ]
    with pytest.raises(ValueError, match="user_id"):
        to_feature_matrix(df)


@pytest.mark.parametrize(
    "query, balanced, threshold",
    [
        (modelling.score_logistic, False, 0.3),
        (modelling.score_class_weighted, True, 0.5),
    ],
    ids=["plain", "balanced"],
)
def test_logistic_scores_match_brute_force(spark, data_dir, query, balanced, threshold):
    actual = query(spark, data_dir).toPandas()
    expected = get_values_by_user(
        logistic_scores(*read_files(data_dir), balanced), "score"
    )
    assert get_values_by_user(actual, "churn_probability") == pytest.approx(
        expected, rel=1e-5, abs=1e-9
    )
    assert list(actual.prediction) == list(actual.churn_probability > threshold)


def test_coefficients_match_brute_force(spark, data_dir):
    train, _ = read_files(data_dir)
    valid_users, x = brute_force.inputs(train, train)
    _, expected = brute_force.fit_logistic(x, valid_users.churned.to_numpy())
    actual = (
        modelling.logistic_coefficients(spark, data_dir).toPandas().sort_values("place")
    )
    assert dict(zip(actual.feature, actual.coefficient)) == pytest.approx(
        dict(zip([*FEATURES, "gender"], expected)), abs=1e-5
    )
    assert (
        list(actual.place) == list(range(1, 20))
        and actual.coefficient.abs().is_monotonic_decreasing
    )


def test_churn_remains_positive_class_when_most_users_churn(spark):
    users = [
        row | {"churned": 1 - row["churned"]}
        for row in awkward.random_users(200, seed=8)
    ]
    train = make_feature_matrix_df(spark, users)
    assert evaluation.compute_auc(ChurnModel.fit(train).score(train)) > 0.75


@pytest.mark.parametrize(
    "query, column, threshold, allowance",
    [
        (modelling.score_random_forest, "churn_probability", 0.5, 0.05),
        (modelling.score_boosted_trees, "churn_probability", 0.5, 0.06),
        (modelling.score_decision_tree, "churn_probability", 0.5, 0.1),
        (modelling.score_linear_svm, "margin", 0.0, 0.03),
    ],
    ids=["forest", "boosted", "tree", "svm"],
)
def test_other_families_reach_logistic_auc_within_tolerance(
    spark, sample_dir, query, column, threshold, allowance
):
    baseline = logistic_scores(*read_files(sample_dir))
    actual = query(spark, sample_dir).toPandas()
    assert get_values_by_user(actual, "churned") == get_values_by_user(
        baseline, "churned"
    )
    assert list(actual.prediction) == list(actual[column] > threshold)
    min_auc = pairwise_auc(baseline.churned, baseline.score) - allowance
    assert pairwise_auc(actual.churned, actual[column]) >= min_auc


@pytest.mark.parametrize(
    "family", ["logistic regression", "decision tree", "naive bayes"]
)
def test_save_and_load_preserve_predictions(spark, tmp_path, awkward_dir, family):
    model = ChurnModel.fit(
        inputs.read_train_file(spark, awkward_dir), FAMILIES[family]()
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = ChurnModel.load(spark, f"{tmp_path}/model")
    test = inputs.test_file(spark, awkward_dir)
    assert collect_sorted_rows(loaded.predict(test)) == collect_sorted_rows(
        model.predict(test)
    )
    with pytest.raises(FileExistsError):
        model.save(spark, f"{tmp_path}/model")


def test_scores_active_listeners_with_saved_model(spark, tmp_path, data_dir):
    ChurnModel.fit(inputs.read_train_file(spark, data_dir)).save(
        spark, f"{tmp_path}/model"
    )
    log_path = table_path(data_dir, "listen_log")
    report = score_listeners(spark, f"{tmp_path}/model", log_path, f"{tmp_path}/scores")

    active_users = (
        feature_matrix(inputs.events(spark, data_dir)).where("churned = 0").toPandas()
    )
    expected = get_values_by_user(
        logistic_scores(read_files(data_dir)[0], active_users), "score"
    )
    actual = spark.read.parquet(f"{tmp_path}/scores").toPandas()
    assert get_values_by_user(actual, "churn_probability") == pytest.approx(
        expected, rel=1e-4, abs=1e-9
    )
    assert list(actual.at_risk) == list(actual.churn_probability > 0.3)
    assert (report.n_scored, report.n_skipped) == (
        len(expected),
        len(active_users) - len(expected),
    )


def test_feature_contributions_are_ranked_and_reconstruct_scores(spark, awkward_dir):
    scores = modelling.score_active_listeners(spark, awkward_dir)
    contributions = modelling.explain_churn_risk(spark, awkward_dir)
    assert_columns(scores, "user_id string, churn_probability double, at_risk boolean")
    assert_columns(
        contributions,
        "user_id string, feature string, deviation double, contribution double, base_log_odds double, place int",
    )
    train, _ = read_files(awkward_dir)
    active_users = (
        feature_matrix(inputs.events(spark, awkward_dir))
        .where("churned = 0")
        .toPandas()
    )
    valid_users, x = brute_force.inputs(train, active_users)
    deviations = dict(
        zip(valid_users.user_id, x - brute_force.inputs(train, train)[1].mean(axis=0))
    )
    expected = get_values_by_user(logistic_scores(train, active_users), "score")
    assert get_values_by_user(scores.toPandas(), "churn_probability") == pytest.approx(
        expected, rel=1e-4, abs=1e-9
    )

    reconstructed_scores = {}
    for user_id, rows in (
        contributions.toPandas().sort_values("place").groupby("user_id")
    ):
        assert list(rows.place) == list(range(1, 20))
        assert rows.equals(
            rows.sort_values(["contribution", "feature"], ascending=[False, True])
        )
        assert list(
            rows.set_index("feature").deviation[[*FEATURES, "gender"]]
        ) == pytest.approx(deviations[user_id])
        reconstructed_scores[user_id] = brute_force.sigmoid(
            rows.base_log_odds.max() + rows.contribution.sum()
        )
    assert reconstructed_scores == pytest.approx(expected, rel=1e-4, abs=1e-9)


def test_threshold_metrics(spark, data_dir):
    scores = logistic_scores(*read_files(data_dir))
    actual = modelling.threshold_metrics(spark, data_dir).collect()
    assert [row.threshold for row in actual] == [0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
    for row in actual:
        flagged_labels = scores[scores.score > row.threshold].churned
        n_churners = scores.churned.sum()
        true_positives = flagged_labels.sum()
        n_flagged = len(flagged_labels)
        assert row[1:5] == (
            len(scores),
            n_churners,
            true_positives,
            n_flagged - true_positives,
        )
        rates = (
            true_positives / n_flagged,
            true_positives / n_churners,
            2 * true_positives / (n_flagged + n_churners),
        )
        assert row[5:] == pytest.approx(rates)


def test_metrics_are_null_when_denominator_is_zero(spark):
    scores = create_report_df(
        spark, [("a", 0, 0.1)], "user_id string, churned bigint, score double"
    )
    assert evaluation.threshold_metrics(scores).first()[5:] == (None, None, None)
    assert collect_sorted_rows(evaluation.decile_lift(scores)) == [
        (1, 1, 0, 0.1, 0.0, None)
    ]
    assert evaluation.compute_auc(scores) is None


def test_decile_lift(spark, data_dir):
    ranked = logistic_scores(*read_files(data_dir)).sort_values(
        "score", ascending=False
    )
    deciles = ranked.groupby(1 + 10 * np.arange(len(ranked)) // len(ranked))
    expected = [
        (
            decile,
            len(group),
            group.churned.sum(),
            group.score.mean(),
            group.churned.mean(),
        )
        for decile, group in deciles
    ]
    actual = np.array(sorted(modelling.risk_decile_lift(spark, data_dir).collect()))
    np.testing.assert_allclose(actual[:, :5], expected, rtol=1e-5)
    np.testing.assert_allclose(actual[:, 5], actual[:, 4] / ranked.churned.mean())


def test_segments_are_converged_kmeans_clusters(spark, sample_dir):
    train, _ = read_files(sample_dir)
    actual = (
        modelling.listener_segments(spark, sample_dir).toPandas().set_index("user_id")
    )
    actual, values = actual.loc[train.user_id], train[list(FEATURES)]
    points = ((values - values.mean()) / values.std()).to_numpy()
    centroids = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(points)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.97
    assert (actual.distance**2).sum() <= 0.8 * (points**2).sum()


@pytest.mark.parametrize("n_points", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, n_points):
    song_counts = [0] * 200 + [10**i for i in range(1, n_points)]
    users = (
        make_user(str(i), avg_num_of_songs_per_session=n)
        for i, n in enumerate(song_counts)
    )
    actual = segments.segment_users(make_feature_matrix_df(spark, users)).toPandas()
    assert actual.segment.nunique() == n_points and actual.distance.max() < 1e-9


@pytest.mark.parametrize(
    "genders", [[], [None, None], ["F", "F"]], ids=["none", "unusable", "one class"]
)
def test_scores_and_coefficients_are_null_without_both_classes(spark, genders):
    train = make_feature_matrix_df(
        spark, (make_user(str(i), 0, gender) for i, gender in enumerate(genders))
    )
    model = ChurnModel.fit(train)
    expected = [("new", 1, None, None)] if "F" in genders else []
    assert (
        collect_sorted_rows(
            model.predict(make_feature_matrix_df(spark, [make_user("new", 1)]))
        )
        == expected
    )
    assert set(model.coefficients().values()) == {None}
