"""Churn modelling queries: feature encoding, training, evaluation and experiments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fadeout.functions.frames import create_report_df
from fadeout.models import evaluation, experiments, segments, selection
from fadeout.models.classifiers import FAMILIES, ChurnModel
from fadeout.models.encoding import Encoder
from fadeout.plans import best_family, end_to_end, promotion, scoring, training
from fadeout.queries.inputs import events, test_file, read_train_file
from fadeout.runtime import scratch_path
from fadeout.sources.tables import table_path

logger = logging.getLogger(__name__)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features and index gender and label in both splits, using an encoder fitted on the training set."""
    train_df = read_train_file(spark, data_dir)
    encoder = Encoder.fit(train_df)
    combined_df = train_df.selectExpr("'train' AS split", "*").unionByName(
        test_file(spark, data_dir).selectExpr("'test' AS split", "*")
    )
    n_skipped = encoder.skipped(combined_df).count()
    logger.info("skipped %d rows with a null or unseen gender", n_skipped)
    return encoder.scale(combined_df).drop("churned", "features", *encoder.categories)


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index assigned to each gender and label value."""
    encoder = Encoder.fit(read_train_file(spark, data_dir).select("churned", "gender"))
    rows = (
        ("churned", *item, index)
        for index, item in enumerate(encoder.label_counts.items())
    )
    labels_df = create_report_df(
        spark, rows, "column_name string, value string, n_rows bigint, value_index int"
    )
    return (
        encoder.categories["gender"]
        .table.selectExpr("'gender' AS column_name", "*")
        .unionByName(labels_df)
    )


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test users as scored by the final model, a penalised logistic regression."""
    return _fit_final_model(spark, data_dir).predict(test_file(spark, data_dir))


def score_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a logistic regression fitted with balanced class weights."""
    model = ChurnModel.fit(read_train_file(spark, data_dir), balanced=True)
    return model.predict(test_file(spark, data_dir), threshold=0.5)


def score_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest of 20 trees."""
    return _score_family(spark, data_dir, "random forest")


def score_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with 20 gradient-boosted trees."""
    return _score_family(spark, data_dir, "gradient-boosted tree")


def score_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test users as scored by a single decision tree."""
    return _score_family(spark, data_dir, "decision tree")


def score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with multinomial naive Bayes."""
    return _score_family(spark, data_dir, "naive bayes")


def score_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a linear support vector classifier and return the margins."""
    model = ChurnModel.fit(read_train_file(spark, data_dir), FAMILIES["linear svc"]())
    return model.predict(test_file(spark, data_dir), threshold=0.0, name="margin")


def _fit_final_model(spark: SparkSession, data_dir: str) -> ChurnModel:
    return ChurnModel.fit(read_train_file(spark, data_dir))


def _score_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    model = ChurnModel.fit(read_train_file(spark, data_dir), FAMILIES[family]())
    return model.predict(test_file(spark, data_dir), threshold=0.5)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the final model's coefficients by magnitude. Positive values indicate higher churn risk."""
    coefficients = _fit_final_model(spark, data_dir).coefficients()
    rows = ((*item, rank) for rank, item in enumerate(coefficients.items(), 1))
    return create_report_df(
        spark, rows, "feature string, coefficient double, place int"
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the random forest and gradient-boosted tree models."""
    return experiments.tree_importance(read_train_file(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's true and false positives, precision and recall at each candidate threshold."""
    scores_df = _fit_final_model(spark, data_dir).score(test_file(spark, data_dir))
    return evaluation.threshold_metrics(scores_df)


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn in each risk decile of the test set."""
    return evaluation.decile_lift(
        _fit_final_model(spark, data_dir).score(test_file(spark, data_dir))
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six classifier families by three-fold cross-validated AUC and flag the best."""
    train_df = read_train_file(spark, data_dir)
    encoder = Encoder.fit(train_df)
    results = selection.compare_families(encoder, encoder.training_rows(train_df))
    schema = "model string, cv_auc double, train_auc double, is_best boolean"
    return create_report_df(spark, results, schema)


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic regression's 108 settings by cross-validated AUC, with the best marked."""
    schema = "max_iter int, reg_param double, threshold double, cv_auc double, is_best boolean"
    return create_report_df(spark, _run_tuning(spark, data_dir).grid, schema)


def tuned_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best grid search model's coefficients, ranked by magnitude, and its hyperparameters."""
    tuning = _run_tuning(spark, data_dir)
    classifier = tuning.model.classifier
    best = tuning.best
    metadata = (
        classifier and classifier.intercept,
        best.max_iter,
        best.reg_param,
        best.threshold,
        best.cv_auc,
    )
    return create_report_df(
        spark,
        (
            (*item, rank, *metadata)
            for rank, item in enumerate(tuning.model.coefficients().items(), 1)
        ),
        "feature string, coefficient double, place int, intercept double, "
        "max_iter int, reg_param double, threshold double, cv_auc double",
    )


def _run_tuning(spark: SparkSession, data_dir: str) -> selection.TuningResult:
    train_df = read_train_file(spark, data_dir)
    encoder = Encoder.fit(train_df)
    return selection.tune_logistic(encoder, encoder.training_rows(train_df))


def score_best_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best model of the six families and score the test set with the saved model."""
    paths = (table_path(data_dir, name) for name in ("churn_train", "churn_test"))
    return best_family.score_with_best_family(
        spark, *paths, scratch_path(spark, "best-family")
    ).scores


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision thresholds from 0.05 to 0.95 by cross-validated F1 and flag the best."""
    train_df = read_train_file(spark, data_dir)
    encoder = Encoder.fit(train_df)
    return selection.tune_threshold(encoder, encoder.training_rows(train_df))


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job on the train and test files and return a one-row summary."""
    report = training.train_churn_model(
        spark, table_path(data_dir, "churn_train"), table_path(data_dir, "churn_test")
    )
    train_stats = report.files["train"]
    test_stats = report.files["test"]
    summary = {
        "n_train bigint": train_stats["n_rows"] - train_stats["n_unusable"],
        "n_test bigint": test_stats["n_rows"] - test_stats["n_unusable"],
        "n_skipped bigint": train_stats["n_unusable"] + test_stats["n_unusable"],
        "best_family string": report.best_family.model,
        "best_family_cv_auc double": report.best_family.cv_auc,
        "tuned_max_iter int": report.tuned.max_iter,
        "tuned_reg_param double": report.tuned.reg_param,
        "tuned_cv_auc double": report.tuned.cv_auc,
        "test_auc double": report.test_auc,
    }
    return create_report_df(spark, [list(summary.values())], ", ".join(summary))


def churn_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the stored event log to a fitted model and return predictions for all users."""
    output_dir = scratch_path(spark, "end-to-end")
    end_to_end.run_end_to_end(spark, table_path(data_dir, "listen_log"), output_dir)
    return end_to_end.read_predictions(spark, output_dir)


def score_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the final model and score the log's active users with the saved model."""
    output_dir = scratch_path(spark, "scoring")
    model_path = f"{output_dir}/model"
    scores_path = f"{output_dir}/scores"
    _fit_final_model(spark, data_dir).save(spark, model_path)
    scoring.score_listeners(
        spark, model_path, table_path(data_dir, "listen_log"), scores_path
    )
    return spark.read.schema(scoring.SCORES_SCHEMA).parquet(scores_path)


def explain_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions to each active user's churn risk, largest increase first."""
    model_path = scratch_path(spark, "model")
    _fit_final_model(spark, data_dir).save(spark, model_path)
    return scoring.explain_listeners(
        spark, model_path, table_path(data_dir, "listen_log")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the final model as champion, evaluate a challenger fitted on the log, and return the results."""
    store_path = scratch_path(spark, "model-store")
    store = promotion.ModelStore(spark, store_path)
    store.install(_fit_final_model(spark, data_dir))
    promotion.retrain_and_promote(spark, table_path(data_dir, "listen_log"), store_path)
    return store.standings().drop("folder")


def compare_imbalance_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether downsampling, upsampling or SMOTE improves the final model."""
    train_df = read_train_file(spark, data_dir)
    test_df = test_file(spark, data_dir)
    return experiments.compare_resampling_methods(train_df, test_df)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the final model's performance changes with training set size."""
    return experiments.learning_curve(
        read_train_file(spark, data_dir), test_file(spark, data_dir)
    )


def time_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether time-based features improve the model for users in the event log."""
    return experiments.time_feature_gain(events(spark, data_dir))


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model by training on history and predicting cancellations in each following two weeks."""
    return experiments.backtest(events(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the training users into five behavioural segments to compare their churn rates."""
    return segments.segment_users(read_train_file(spark, data_dir))
