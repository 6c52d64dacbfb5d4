"""Ingest raw event files into the event log. Every line is either accepted or quarantined."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fadeout.functions.frames import union_all
from fadeout.runtime import cached, run_concurrently
from fadeout.schema import EVENT_SCHEMA
from fadeout.sources.event_files import EventFiles
from fadeout.sources.event_log import (
    INITIAL_LOAD,
    list_date_partitions,
    merge_events,
    write_log,
)
from fadeout.sources.filesystem import require_absent
from fadeout.sources.parsed import select_accepted, count_outcomes, select_rejected
from fadeout.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def ingest_files(
    spark: SparkSession,
    inputs: Sequence[EventFiles],
    log_path: str,
    quarantine_path: str,
) -> dict[str, int]:
    """Start a new log from event files, repeats included, and return the lines per outcome.

    The log's ``source`` column tells the format that each event came in.
    """
    require_absent(spark, log_path, quarantine_path)
    parsed_inputs = (
        files.parse(spark).withColumn("source", lit(files.format_name))
        for files in inputs
    )
    with cached(union_all(parsed_inputs)) as parsed:
        outcome_counts = report_outcomes(parsed)
        run_concurrently(
            spark,
            [
                lambda: write_log(
                    select_accepted(parsed, "source"), log_path, ["source"]
                ),
                lambda: quarantine(parsed, quarantine_path, INITIAL_LOAD),
            ],
        )
    return outcome_counts


def import_archive(
    spark: SparkSession, inputs: Sequence[EventFiles], output_dir: str
) -> dict[str, int]:
    """Ingest files of mixed formats and layouts into ``log`` and ``quarantine`` under ``output_dir``.

    Every file's columns are validated before anything is written.
    """
    return ingest_files(spark, inputs, f"{output_dir}/log", f"{output_dir}/quarantine")


def read_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the events written by :func:`import_archive`, including the ``source`` column."""
    schema = StructType(list(EVENT_SCHEMA)).add("source", "string")
    return spark.read.schema(schema).parquet(f"{output_dir}/log").select(*schema.names)


def merge_lines(
    parsed: DataFrame, log_path: str, quarantine_path: str, load: str
) -> dict[str, int]:
    """Add parsed lines to a log without adding repeats, and return the lines per outcome.

    ``load`` names this delivery. Running it again, after a stop or not, adds only what is missing.
    A log that is not stored by date is refused before anything is written.
    """
    list_date_partitions(parsed.sparkSession, log_path)
    with cached(parsed):
        outcome_counts = report_outcomes(parsed)
        quarantine(parsed, quarantine_path, load)
        merge_events(select_accepted(parsed), log_path, load)
    return outcome_counts


def report_outcomes(parsed: DataFrame) -> dict[str, int]:
    """Log and return the counts of accepted lines and of rejected lines by reason."""
    outcome_counts = dict(sorted(count_outcomes(parsed).collect()))
    logger.info("lines per outcome: %s", outcome_counts)
    return outcome_counts


def quarantine(parsed: DataFrame, path: str, load: str) -> None:
    """Write a load's rejected lines to the quarantine table. Rerunning a load overwrites its partition."""
    VersionedTable(parsed.sparkSession, path, "load").write(
        load, select_rejected(parsed).hint("rebalance")
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read all quarantined lines with their load ID, source file and rejection reason."""
    schema = StructType.fromDDL(
        "load string, file_name string, body string, reason string"
    )
    return VersionedTable(spark, path, "load").read(schema)
