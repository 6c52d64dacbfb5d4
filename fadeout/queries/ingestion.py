"""Ingestion queries that parse raw landed lines into a typed event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fadeout.plans.ingest import ingest_files, merge_lines
from fadeout.queries.inputs import read_raw_log
from fadeout.runtime import scratch_path
from fadeout.schema import EVENT_COLUMNS
from fadeout.sources import json_events
from fadeout.sources.event_files import (
    EventFiles,
    restore_delimited_files,
    restore_json_files,
)
from fadeout.sources.event_log import INITIAL_LOAD, read_loads, read_log, write_log
from fadeout.sources.parsed import count_outcomes
from fadeout.sources.tables import read_table


def ingest_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed JSON files, quarantine invalid lines and return the typed event log."""
    scratch_dir = scratch_path(spark, "json-ingest")
    json_files = restore_json_files(
        read_table(spark, data_dir, "json_lines"), f"{scratch_dir}/raw"
    )
    return _ingest(spark, [json_files], scratch_dir)


def ingest_delimited_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV and TSV exports, quarantine invalid lines and return the typed event log."""
    scratch_dir = scratch_path(spark, "delimited-ingest")
    delimited_files = restore_delimited_files(
        read_table(spark, data_dir, "csv_lines"), f"{scratch_dir}/raw"
    )
    return _ingest(spark, delimited_files, scratch_dir)


def _ingest(
    spark: SparkSession, inputs: Sequence[EventFiles], output_dir: str
) -> DataFrame:
    ingest_files(spark, inputs, f"{output_dir}/log", f"{output_dir}/quarantine")
    return read_log(spark, f"{output_dir}/log")


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by date, merge in the landed events and return it with new rows flagged."""
    scratch_dir = scratch_path(spark, "merge")
    write_log(read_raw_log(spark, data_dir), f"{scratch_dir}/log")
    parsed_df = json_events.parse_json_lines(read_table(spark, data_dir, "json_lines"))
    merge_lines(
        parsed_df, f"{scratch_dir}/log", f"{scratch_dir}/quarantine", load="landed"
    )
    is_new = col("load") != INITIAL_LOAD
    return read_loads(spark, f"{scratch_dir}/log").select(
        *EVENT_COLUMNS, is_new.alias("is_new")
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from the landed JSON to reveal drift from the event schema."""
    return json_events.infer_fields(read_table(spark, data_dir, "json_lines"))


def landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines and late-arriving events in each landed JSON file."""
    return json_events.landing_report(read_table(spark, data_dir, "json_lines"))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed JSON lines by parse outcome: accepted or the rejection reason."""
    return count_outcomes(
        json_events.parse_json_lines(read_table(spark, data_dir, "json_lines"))
    )
