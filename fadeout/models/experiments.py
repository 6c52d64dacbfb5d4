"""Churn model experiments: feature importance, resampling, learning curves, time features and backtesting."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from fadeout.functions.frames import create_report_df
from fadeout.models import resampling
from fadeout.models.classifiers import (
    FAMILIES,
    ChurnModel,
    sort_by_magnitude,
    fit_classifier,
    build_logistic_regression,
    with_score,
)
from fadeout.models.encoding import Encoder, partitions_for
from fadeout.models.evaluation import compute_auc, compute_aucs, threshold_metrics
from fadeout.models.selection import cross_validate
from fadeout.operators.features import feature_history, feature_matrix
from fadeout.operators.labels import build_horizon_labels
from fadeout.operators.user_stats import time_features
from fadeout.runtime import checkpoint, map_concurrently, materialize
from fadeout.schema import MATRIX_COLUMNS

Resampler = Callable[[DataFrame, Encoder], DataFrame]

RESAMPLERS: dict[str, Resampler] = {
    "none": lambda shuffled_df, encoder: shuffled_df,
    "downsample": resampling.downsample,
    "upsample": resampling.upsample,
    "smote": resampling.smote,
}


def tree_importance(
    train: DataFrame,
    families: Sequence[str] = ("random forest", "gradient-boosted tree"),
) -> DataFrame:
    """Return the impurity-based importance and rank of each feature for each tree ensemble."""
    spark = train.sparkSession
    schema = "model string, feature string, importance double, place int"
    encoder = Encoder.fit(train)
    if not encoder.has_both_labels:
        return create_report_df(spark, [], schema)
    encoded_df = encoder.training_rows(train)

    def rank_features(family: str) -> list[tuple]:
        model = fit_classifier(encoder, encoded_df, FAMILIES[family]())
        importances = sort_by_magnitude(
            encoder.input_names, model.featureImportances.toArray().tolist()
        )
        return [
            (family, name, importance, rank)
            for rank, (name, importance) in enumerate(importances.items(), 1)
        ]

    return create_report_df(
        spark,
        chain.from_iterable(map_concurrently(spark, rank_features, families)),
        schema,
    )


def compare_resampling_methods(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit a model per resampling method and report its test AUC and recall at a threshold of 0.5."""
    spark = train.sparkSession
    encoder = Encoder.fit(train)
    shuffled_df = resampling.shuffle_by_class(train, encoder)
    n_partitions = partitions_for(encoder.n_usable)

    def evaluate_method(method: str) -> tuple:
        sample = checkpoint(
            RESAMPLERS[method](shuffled_df, encoder).repartition(n_partitions)
        )
        n_churners, n_retained = sample.selectExpr(
            "count_if(churned = 1)", "count_if(churned = 0)"
        ).first()
        scores = with_score(
            fit_classifier(encoder, sample) if n_churners and n_retained else None,
            encoder.encode(test),
        )
        recall = threshold_metrics(scores, [0.5]).first().recall
        return method, n_churners, n_retained, compute_auc(scores), recall

    return create_report_df(
        spark,
        map_concurrently(spark, evaluate_method, RESAMPLERS),
        "remedy string, train_churners bigint, train_non_churners bigint, "
        "test_auc double, test_recall double",
    )


def learning_curve(
    train: DataFrame, test: DataFrame, percents: Sequence[int] = (10, 25, 50, 100)
) -> DataFrame:
    """Compute training and test AUC on nested samples. A curve that is still rising suggests more data would help."""
    spark = train.sparkSession
    encoder = Encoder.fit(train)
    shuffled_df = resampling.shuffle_by_class(train, encoder)

    def evaluate_sample(percent: int) -> tuple:
        sample = resampling.stratified_sample(shuffled_df, percent)
        model = fit_classifier(encoder, sample) if encoder.has_both_labels else None
        aucs = compute_aucs(
            [with_score(model, sample), with_score(model, encoder.encode(test))]
        )
        return percent, sample.count(), *aucs

    schema = "train_percent int, n_train bigint, train_auc double, test_auc double"
    return create_report_df(
        spark, map_concurrently(spark, evaluate_sample, percents), schema
    )


def time_feature_gain(events: DataFrame) -> DataFrame:
    """Compare the model's AUC with and without time-based features, using the same folds."""
    spark = events.sparkSession
    base_features = feature_matrix(events).filter(col("gender").isNotNull())
    matrix = checkpoint(base_features.join(time_features(events).fillna(0), "user_id"))
    encoder = Encoder.fit(matrix)
    encoded_df = encoder.training_rows(matrix)
    feature_sets = {"base": MATRIX_COLUMNS, "with_time": matrix.columns}

    def evaluate_feature_set(feature_set: str) -> tuple:
        feature_indices = [
            i
            for i, name in enumerate(encoder.input_names)
            if name in feature_sets[feature_set]
        ]
        inputs = array(*(col("inputs")[i] for i in feature_indices))
        subset_df = encoded_df.select("churned", "fold", inputs.alias("inputs"))
        (result,) = cross_validate(encoder, subset_df, [build_logistic_regression()])
        return feature_set, encoder.n_usable, result.train_auc, result.cv_auc

    schema = "feature_set string, n_users bigint, train_auc double, cv_auc double"
    return create_report_df(
        spark, map_concurrently(spark, evaluate_feature_set, feature_sets), schema
    )


def backtest(events: DataFrame, horizon_weeks: int = 2) -> DataFrame:
    """Run a walk-forward backtest: score each Monday with a model fitted on the latest labelled examples.

    An example is a recently active user with their features as of a Monday, labelled by whether
    they cancel within the horizon. Training uses the examples from one horizon before the cutoff, the
    latest with known labels, so no data from the cutoff onwards leaks into its model or scores.
    """
    spark = events.sparkSession
    horizon = timedelta(weeks=horizon_weeks)
    labels = checkpoint(build_horizon_labels(events, horizon_weeks=horizon_weeks))
    cutoffs = sorted(row.cutoff for row in labels.select("cutoff").distinct().collect())
    test_cutoffs = [cutoff for cutoff in cutoffs if cutoff - horizon in cutoffs]
    schema = "cutoff date, n_train bigint, n_test bigint, test_churners bigint, test_auc double"
    if not test_cutoffs:
        return create_report_df(spark, [], schema)

    feature_snapshots = feature_history(events, cutoffs).drop("churned")
    outcomes = labels.selectExpr(
        "cutoff AS as_of", "user_id", "bigint(churns_soon) AS churned"
    )
    examples = materialize(
        feature_snapshots.join(outcomes, ["as_of", "user_id"]), "examples", by=["as_of"]
    )

    def get_examples(cutoff: date) -> DataFrame:
        return examples.filter(col("as_of") == cutoff).drop("as_of")

    def evaluate_cutoff(cutoff: date) -> tuple:
        model = ChurnModel.fit(get_examples(cutoff - horizon))
        scores = model.score(get_examples(cutoff))
        n_test, n_churners = scores.selectExpr(
            "count(*)", "count_if(churned = 1)"
        ).first()
        return cutoff, model.encoder.n_usable, n_test, n_churners, compute_auc(scores)

    return create_report_df(
        spark, map_concurrently(spark, evaluate_cutoff, test_cutoffs), schema
    )
