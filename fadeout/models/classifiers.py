"""Classifier families and a wrapper that pairs a fitted model with its feature encoder."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, posexplode, sort_array, struct

from fadeout.models.encoding import Encoder, with_feature_vector
from fadeout.runtime import CacheLimiter
from fadeout.sources.filesystem import require_absent

logger = logging.getLogger(__name__)

# Hyperparameters of the final model, and the random seed for tree models.
L2_PENALTY = 0.01
MAX_ITERATIONS = 100
RISK_THRESHOLD = 0.3
MODEL_SEED = 42

# Optimising the hinge loss takes hundreds of cheap passes, so task overhead dominates on smaller partitions.
HINGE_PARTITION_ROWS = 1_000_000
MIN_HINGE_PARTITIONS = 4

_fit_cache_budget = CacheLimiter()


def build_logistic_regression(
    penalty: float = L2_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = 1e-10,
) -> LogisticRegression:
    """Build a logistic regression estimator with an L2 penalty on the standardised coefficients.

    The default tolerance is tight because users far outside the training range magnify coefficient errors.
    """
    return LogisticRegression(regParam=penalty, maxIter=max_iterations, tol=tolerance)


# Estimator factories with MLlib's defaults. Estimators need an active SparkSession, so they are created lazily.
FAMILIES: dict[str, Callable[[], Estimator]] = {
    "logistic regression": LogisticRegression,
    "random forest": lambda: RandomForestClassifier(seed=MODEL_SEED),
    "gradient-boosted tree": lambda: GBTClassifier(seed=MODEL_SEED),
    "linear svc": LinearSVC,
    "decision tree": lambda: DecisionTreeClassifier(seed=MODEL_SEED),
    "naive bayes": NaiveBayes,
}


def fit_classifier(
    encoder: Encoder, encoded_df: DataFrame, estimator: Estimator | None = None
) -> Model:
    """Fit an estimator (default: :func:`build_logistic_regression`) on encoded rows.

    Every fit caches its own copy of the rows, and a copy that spills is read from disk in every iteration.
    To avoid spilling, this call blocks while concurrent fits occupy the available executor memory.
    """
    if isinstance(estimator, LinearSVC):
        encoded_df = encoded_df.coalesce(
            max(
                MIN_HINGE_PARTITIONS, math.ceil(encoder.n_usable / HINGE_PARTITION_ROWS)
            )
        )
    with _fit_cache_budget.taken(encoded_df.sparkSession, encoder.fit_bytes):
        return (estimator or build_logistic_regression()).fit(
            with_feature_vector(encoded_df)
        )


def with_score(classifier: Model | None, encoded_df: DataFrame) -> DataFrame:
    """Add ``score``: the churn probability, or the margin of a support vector classifier.

    Linear models are evaluated as SQL expressions, which is several times faster than using ML vectors.
    """
    if classifier is None:
        return encoded_df.selectExpr("*", "double(NULL) AS score")
    if isinstance(classifier, LinearSVCModel):
        return encoded_df.selectExpr("*", f"{_margin_sql(classifier)} AS score")
    if isinstance(classifier, LogisticRegressionModel):
        return encoded_df.selectExpr(
            "*", f"1 / (1 + exp(-({_margin_sql(classifier)}))) AS score"
        )
    score = get(vector_to_array(col("probability")), 1)
    return classifier.transform(with_feature_vector(encoded_df)).select(
        *encoded_df.columns, score.alias("score")
    )


def _margin_sql(model: LinearSVCModel | LogisticRegressionModel) -> str:
    weights = model.coefficients.toArray().tolist()
    terms = (f"inputs[{i}] * {weight!r}D" for i, weight in enumerate(weights))
    # Cast from a string: a model fitted on a single class has an infinite intercept, which has no SQL literal.
    return " + ".join([f"double('{model.intercept!r}')", *terms])


@dataclass(frozen=True)
class ChurnModel:
    """A classifier and the feature encoder it was fitted with.

    If either class is missing from the training data, ``classifier`` is None and every score is null.
    """

    encoder: Encoder
    classifier: Model | None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        estimator: Estimator | None = None,
        balanced: bool = False,
    ) -> "ChurnModel":
        """Fit an estimator (default: :func:`build_logistic_regression`), with class weights if ``balanced``."""
        encoder = Encoder.fit(train)
        if not encoder.has_both_labels:
            logger.warning(
                "no model fitted: users per label are %s", encoder.label_counts
            )
            return cls(encoder, None)
        estimator = estimator or build_logistic_regression()
        encoded_df = encoder.training_rows(train, folds=False)
        if balanced:
            class_size = (
                f"if(churned = 1, {encoder.class_size(1)}, {encoder.class_size(0)})"
            )
            encoded_df = encoded_df.selectExpr(
                "*", f"{encoder.n_usable} / 2 / {class_size} AS weight"
            )
            estimator = estimator.copy({estimator.weightCol: "weight"})
        return cls(encoder, fit_classifier(encoder, encoded_df, estimator))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a model written by :meth:`save`."""
        encoder = Encoder.load(spark, f"{path}/encoder")
        stages = PipelineModel.load(f"{path}/classifier").stages
        return cls(encoder, stages[0] if stages else None)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier with its scaling ranges and category indexes. Fails if the path exists."""
        require_absent(spark, path)
        PipelineModel([self.classifier] if self.classifier else []).save(
            f"{path}/classifier"
        )
        self.encoder.save(spark, f"{path}/encoder")

    @property
    def even_odds(self) -> float:
        """The score at the decision boundary, where neither class is favoured."""
        return 0.0 if isinstance(self.classifier, LinearSVCModel) else 0.5

    def score(self, matrix: DataFrame) -> DataFrame:
        """Return the usable rows with ``score`` added and the feature columns dropped."""
        is_naive_bayes = isinstance(self.classifier, NaiveBayesModel)
        encoded_df = self.encoder.encode(matrix, non_negative=is_naive_bayes)
        return with_score(self.classifier, encoded_df).drop("inputs")

    def predict(
        self,
        matrix: DataFrame,
        threshold: float = RISK_THRESHOLD,
        name: str = "churn_probability",
    ) -> DataFrame:
        """Return scores in the column ``name``, with ``prediction`` set to 1 where they exceed ``threshold``."""
        return (
            self.score(matrix)
            .withColumn("prediction", (col("score") > threshold).cast("int"))
            .withColumnRenamed("score", name)
        )

    def coefficients(self) -> dict[str, float | None]:
        """Return a linear model's coefficient for each scaled feature, by descending magnitude."""
        if self.classifier is None:
            return dict.fromkeys(sorted(self.encoder.input_names))
        return sort_by_magnitude(
            self.encoder.input_names, self.classifier.coefficients.toArray().tolist()
        )

    def explain(self, matrix: DataFrame) -> DataFrame:
        """Return a linear model's log-odds contributions per usable user and feature, ranked in ``place``.

        The ``contribution`` is the coefficient times the feature's ``deviation`` from its training mean. A
        user's contributions and ``base_log_odds`` sum to their log-odds; without a classifier, both
        are null.
        """
        names = self.encoder.input_names
        means = self.encoder.mean_inputs
        weights, base_log_odds = [None] * len(names), None
        if self.classifier is not None:
            weights = self.classifier.coefficients.toArray().tolist()
            base_log_odds = self.classifier.intercept + math.sumprod(weights, means)

        def build_contribution_struct(i: int) -> Column:
            deviation = col("inputs")[i] - means[i]
            contribution = deviation * weights[i] + 0.0
            fields = {
                "feature": lit(names[i]),
                "deviation": deviation,
                "contribution": contribution,
            }
            return struct(
                -contribution, *(field.alias(name) for name, field in fields.items())
            )

        ranked_contributions = posexplode(
            sort_array(array(*map(build_contribution_struct, range(len(names)))))
        )
        return (
            self.encoder.encode(matrix)
            .select(
                "user_id",
                lit(base_log_odds).cast("double").alias("base_log_odds"),
                ranked_contributions,
            )
            .selectExpr(
                "user_id",
                "col.feature",
                "col.deviation",
                "col.contribution",
                "base_log_odds",
                "pos + 1 place",
            )
        )


def sort_by_magnitude(names: list[str], weights: list[float]) -> dict[str, float]:
    """Return a name-to-weight mapping sorted by descending absolute value, then by name."""
    return dict(sorted(zip(names, weights), key=lambda item: (-abs(item[1]), item[0])))
