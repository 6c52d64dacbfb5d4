"""Retrain on the current log and promote the candidate only if it outperforms the production model."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fadeout.functions.frames import create_report_df
from fadeout.models.classifiers import ChurnModel
from fadeout.models.evaluation import compute_aucs
from fadeout.operators.cleaning import clean_events
from fadeout.operators.features import feature_matrix
from fadeout.operators.splitting import with_split
from fadeout.plans.reports import log_table
from fadeout.runtime import materialize
from fadeout.sources.event_log import read_log
from fadeout.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_EVALUATION_SCHEMA = (
    "model string, folder string, n_train bigint, n_test bigint, test_churners bigint, test_auc double, "
    "in_service boolean"
)


class ModelEvaluation(NamedTuple):
    """The latest evaluation result for a saved model."""

    model: str
    folder: str
    n_train: int
    n_test: int | None = None
    test_churners: int | None = None
    test_auc: float | None = None
    in_service: bool = True


class ModelStore:
    """A registry of saved models that tracks which one is in production.

    A model is fully saved before the registry references it, and registry updates are atomic, so a
    failure at any point leaves one complete model in production.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._records = VersionedTable(spark, f"{path}/records", "record")

    def install(self, model: ChurnModel) -> None:
        """Promote a model to production without evaluating it."""
        self.record(
            [ModelEvaluation("current", self.save(model), model.encoder.n_usable)]
        )

    def save(self, model: ChurnModel) -> str:
        """Save a model and return its folder name."""
        folder = uuid.uuid4().hex
        model.save(self._spark, self.path_of(folder))
        return folder

    def path_of(self, folder: str) -> str:
        """Return the path to load a saved model from."""
        return f"{self._path}/models/{folder}"

    def record(self, evaluations: list[ModelEvaluation]) -> None:
        """Replace the latest evaluation records. Previous versions remain in storage."""
        self._records.write(
            "latest", create_report_df(self._spark, evaluations, _EVALUATION_SCHEMA)
        )

    def standings(self) -> DataFrame:
        """Read the latest evaluation records."""
        return self._records.read(StructType.fromDDL(_EVALUATION_SCHEMA))

    def in_service(self) -> str:
        """Return the folder name of the production model."""
        current_record = self.standings().filter("in_service").first()
        if current_record is None:
            raise ValueError(f"no model is in service at {self._path}")
        return current_record.folder


def retrain_and_promote(
    spark: SparkSession, log_path: str, store_path: str
) -> list[ModelEvaluation]:
    """Fit a candidate on the training split and promote it if it strictly improves the test AUC.

    Both models are evaluated on the same users: those in the test split that both can score.
    """
    store = ModelStore(spark, store_path)
    current_folder = store.in_service()
    current = ChurnModel.load(spark, store.path_of(current_folder))
    users = materialize(
        with_split(feature_matrix(clean_events(read_log(spark, log_path)))), "users"
    )
    train, test = (
        users.filter(f"split = '{split}'").drop("split") for split in ("train", "test")
    )
    candidate = ChurnModel.fit(train)

    eval_users = candidate.encoder.usable(current.encoder.usable(test))
    counts = eval_users.selectExpr("count(*)", "count_if(churned = 1)").first()
    current_auc, candidate_auc = compute_aucs(
        [current.score(eval_users), candidate.score(eval_users)]
    )
    promoted = None not in (current_auc, candidate_auc) and candidate_auc > current_auc
    evaluations = [
        ModelEvaluation(
            "current",
            current_folder,
            current.encoder.n_usable,
            *counts,
            current_auc,
            not promoted,
        ),
        ModelEvaluation(
            "candidate",
            store.save(candidate),
            candidate.encoder.n_usable,
            *counts,
            candidate_auc,
            promoted,
        ),
    ]
    store.record(evaluations)
    log_table(logger, "models", evaluations)
    return evaluations
