"""Tests for retraining on the event log and model promotion."""

import pytest

from fadeout.models.classifiers import ChurnModel
from fadeout.operators.user_stats import user_gender
from fadeout.plans.promotion import ModelStore, retrain_and_promote
from fadeout.queries import inputs, modelling
from fadeout.sources import filesystem
from fadeout.sources.tables import table_path
from tests.brute_force import pairwise_auc, read_files
from tests.support import SimulatedJobFailure, assert_columns, stop_at_call


def test_promotion_requires_strictly_higher_auc_and_completed_run(
    spark, tmp_path, sample_dir
):
    store_path = str(tmp_path)
    log_path = table_path(sample_dir, "listen_log")
    train = inputs.read_train_file(spark, sample_dir)
    store = ModelStore(spark, store_path)
    store.install(ChurnModel.fit(train.withColumn("churned", 1 - train.churned)))
    inverted_model_dir = store.in_service()
    with stop_at_call(filesystem, "touch"), pytest.raises(SimulatedJobFailure):
        retrain_and_promote(spark, log_path, store_path)
    assert store.in_service() == inverted_model_dir

    previous, promoted = retrain_and_promote(spark, log_path, store_path)
    assert (
        previous.test_auc < 0.5 < promoted.test_auc
        and store.in_service() == promoted.folder != inverted_model_dir
    )
    current, candidate = retrain_and_promote(spark, log_path, store_path)
    assert (
        current.test_auc == candidate.test_auc == promoted.test_auc
        and store.in_service() == promoted.folder
    )


def test_candidate_model_matches_end_to_end_job(spark, sample_dir):
    comparison = modelling.retrain_and_promote(spark, sample_dir)
    predictions = modelling.churn_end_to_end(spark, sample_dir)
    assert_columns(
        predictions,
        "user_id string, churned bigint, split string, churn_probability double, prediction int",
    )
    assert_columns(
        comparison,
        "model string, n_train bigint, n_test bigint, test_churners bigint, test_auc double, in_service boolean",
    )
    genders = user_gender(inputs.events(spark, sample_dir))
    scored = predictions.dropna().join(genders, "user_id").toPandas()
    eval_set = scored[
        (scored.split == "test") & scored.gender.isin(read_files(sample_dir)[0].gender)
    ]
    candidate, current = comparison.orderBy("model").collect()
    assert candidate[1:4] == (
        (scored.split == "train").sum(),
        len(eval_set),
        eval_set.churned.sum(),
    )
    assert candidate.test_auc == pytest.approx(
        pairwise_auc(eval_set.churned, eval_set.churn_probability)
    )
    assert current[2:4] == candidate[2:4]
    assert (
        candidate.in_service
        == (candidate.test_auc > current.test_auc)
        != current.in_service
    )
