"""Build labelled train and test feature files from raw event files."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fadeout.operators.cleaning import clean_events
from fadeout.operators.features import features_from_aggregates, user_aggregates
from fadeout.operators.profiling import profile_columns
from fadeout.operators.splitting import summarize_splits, with_split
from fadeout.plans.ingest import report_outcomes
from fadeout.plans.reports import collect_records, log_table
from fadeout.runtime import cached, materialize, run_concurrently
from fadeout.schema import MATRIX_COLUMNS
from fadeout.sources.event_files import EventFiles
from fadeout.sources.filesystem import require_absent
from fadeout.sources.parsed import select_accepted

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureFilesReport:
    """Counts of lines per parse outcome, nulls and blanks per column, and events, users and churners per split."""

    lines: dict[str, int]
    columns: list[dict]
    sides: list[dict]


def build_feature_files(
    spark: SparkSession, files: EventFiles, train_path: str, test_path: str
) -> FeatureFilesReport:
    """Parse, profile, clean, label and split events, and write the train and test feature matrices.

    Fails fast if either output exists. A user's features depend only on their own events, so
    features are built once, before the split.
    """
    require_absent(spark, train_path, test_path)
    with cached(files.parse(spark).drop("file_name", "body")) as parsed:
        outcome_counts = report_outcomes(parsed)
        events = select_accepted(parsed)
        matrix = features_from_aggregates(
            user_aggregates(clean_events(events)), keep=["n_events"]
        )
        column_stats, users = run_concurrently(
            spark,
            [
                lambda: collect_records(profile_columns(events)),
                lambda: materialize(with_split(matrix), "users"),
            ],
        )
    split_stats, _, _ = run_concurrently(
        spark,
        [
            lambda: collect_records(summarize_splits(users)),
            partial(_write_split, users, "train", train_path),
            partial(_write_split, users, "test", test_path),
        ],
    )
    log_table(logger, "nulls and blanks per column", column_stats)
    log_table(logger, "events, users and churners per side", split_stats)
    return FeatureFilesReport(outcome_counts, column_stats, split_stats)


def _write_split(users: DataFrame, side: str, path: str) -> None:
    users.filter(col("split") == side).select(*MATRIX_COLUMNS).write.parquet(path)
