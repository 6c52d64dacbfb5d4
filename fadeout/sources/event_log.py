"""The event log, stored as Parquet and partitioned by UTC event date.

In addition to the event columns, each row has a ``load`` column identifying the load that wrote it.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fadeout.functions.times import event_date
from fadeout.operators.cleaning import find_duplicate_candidates, deduplicate_new_events
from fadeout.schema import EVENT_COLUMNS, EVENT_SCHEMA
from fadeout.sources import filesystem
from fadeout.sources.parquet_events import (
    LOG_AND_RAW_SCHEMA,
    resolve_event_columns,
    require_key_columns,
)

INITIAL_LOAD = "initial"
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STORED_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        StructField("load", StringType()),
        StructField("event_date", DateType()),
    ]
)


def write_log(events: DataFrame, path: str, extra_columns: Sequence[str] = ()) -> None:
    """Write events to a new log, including any ``extra_columns``. Fails if the path exists."""
    _rebalance_by_date(events, INITIAL_LOAD, extra_columns).write.partitionBy(
        "event_date"
    ).parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the event columns from a Parquet log, partitioned or not, with log or raw column names.

    Raises if the user ID, timestamp or page column is missing from every file.
    """
    try:
        stored_columns = spark.read.option("mergeSchema", True).parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        stored_columns = EVENT_COLUMNS
    require_key_columns(stored_columns, path)
    return (
        spark.read.schema(LOG_AND_RAW_SCHEMA)
        .parquet(path)
        .select(resolve_event_columns(stored_columns))
    )


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """Read events with their ``load`` and ``event_date``. The result is empty if the log does not exist."""
    paths = [path] if filesystem.exists(spark, path) else []
    return spark.read.schema(_STORED_SCHEMA).parquet(*paths)


def merge_events(incoming: DataFrame, path: str, load_id: str) -> None:
    """Deduplicate incoming events and append those not yet in the log to their date partitions.

    Only the affected partitions are read, and existing files are never rewritten. The merge is
    idempotent: a retry detects any events that an interrupted run already wrote. ``incoming`` is
    read several times and should be cached.

    Raises if the log has unpartitioned data, which Spark would ignore once date partitions exist.
    """
    spark = incoming.sparkSession
    partitions = list_date_partitions(spark, path)
    dates = {
        str(day or _NULL_DATE_PARTITION)
        for (day,) in incoming.select(event_date()).distinct().collect()
    }
    affected_partitions = [
        partition for partition in partitions if partition.rpartition("=")[2] in dates
    ]
    existing = find_duplicate_candidates(
        spark.read.schema(EVENT_SCHEMA).parquet(*affected_partitions), incoming
    )
    new_events = deduplicate_new_events(incoming, existing)
    filesystem.add_partitioned(
        _rebalance_by_date(new_events, load_id), path, "event_date"
    )


def list_date_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the log's date partition directories. Raises if the log has data outside them."""
    entries = filesystem.glob_paths(spark, f"{path}/[^_.]*")
    if filesystem.is_file(spark, path) or any(
        not e.rpartition("/")[2].startswith("event_date=") for e in entries
    ):
        raise ValueError(
            f"{path} has data outside event_date folders; ingest it into a new log first"
        )
    return entries


def _rebalance_by_date(
    events: DataFrame, load_id: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``load`` and ``event_date``, then rebalance so small dates get one file and large ones span tasks."""
    return events.select(
        *EVENT_COLUMNS,
        *extra_columns,
        lit(load_id).alias("load"),
        event_date().alias("event_date"),
    ).hint("rebalance", "event_date")
