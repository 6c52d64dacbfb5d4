"""Resumable end-to-end pipeline from the stored event log to churn predictions.

Writes ``features`` and ``predictions`` tables to the output directory, both partitioned by split.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fadeout.models.classifiers import ChurnModel
from fadeout.models.evaluation import compute_auc
from fadeout.operators.cleaning import clean_events
from fadeout.operators.features import feature_matrix
from fadeout.operators.splitting import SPLITS, with_split
from fadeout.schema import MATRIX_SCHEMA
from fadeout.sources.event_log import read_log
from fadeout.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_PREDICTIONS_SCHEMA = "user_id string, churned bigint, split string, churn_probability double, prediction int"


def run_end_to_end(spark: SparkSession, log_path: str, output_dir: str) -> float | None:
    """Clean, label, split, build features, fit on the training set and score all users; return the test AUC.

    Steps already completed in the same output directory are skipped. Users the model cannot score
    are kept in the output with null predictions.
    """
    features = VersionedTable(spark, f"{output_dir}/features", "split")
    if set(features.parts()) != set(SPLITS):
        matrix = feature_matrix(clean_events(read_log(spark, log_path)))
        features.write_parts(SPLITS, with_split(matrix))

    predictions = _predictions_table(spark, output_dir)
    if set(predictions.parts()) != set(SPLITS):
        model = ChurnModel.fit(features.read(MATRIX_SCHEMA, ["train"]))
        users = features.read(StructType(list(MATRIX_SCHEMA)).add("split", "string"))
        skipped = model.encoder.skipped(users).select("user_id", "churned", "split")
        all_predictions = model.predict(users).unionByName(
            skipped, allowMissingColumns=True
        )
        predictions.write_parts(SPLITS, all_predictions)

    test_predictions = read_predictions(spark, output_dir).filter("split = 'test'")
    test_auc = compute_auc(
        test_predictions.withColumnRenamed("churn_probability", "score")
    )
    logger.info("AUC on the test side: %s", test_auc)
    return test_auc


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written by :func:`run_end_to_end`, one row per user."""
    return _predictions_table(spark, output_dir).read(
        StructType.fromDDL(_PREDICTIONS_SCHEMA)
    )


def _predictions_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/predictions", "split")
