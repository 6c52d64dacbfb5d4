"""Point-in-time snapshots of the feature matrix, partitioned by ``as_of``."""

import logging
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, StructField, StructType

from fadeout.functions.times import Day, event_date
from fadeout.operators.features import feature_history
from fadeout.schema import MATRIX_SCHEMA
from fadeout.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_SCHEMA = StructType([StructField("as_of", DateType()), *MATRIX_SCHEMA])


def get_monthly_snapshot_dates(events: DataFrame) -> list[Day]:
    """Return the first day of the following month for each month that has events."""
    event_dates = events.select(event_date().alias("day")).distinct()
    next_month_starts = (
        event_dates.selectExpr("unix_date(last_day(day)) + 1").dropna().distinct()
    )
    return sorted(
        np.datetime64(epoch_day, "D") for (epoch_day,) in next_month_starts.collect()
    )


def build_snapshots(
    events: DataFrame, path: str, dates: Iterable[Day], replace: bool = False
) -> list[Day]:
    """Write a snapshot for each date in a single pass and return the dates that were built.

    Committed snapshots are skipped, so resuming an interrupted run builds only the missing ones.
    With ``replace``, the given dates are rebuilt, for example to include late-arriving events.
    Other partitions are left unchanged.
    """
    table = VersionedTable(events.sparkSession, path, "as_of")
    committed = {} if replace else table.parts()
    pending_dates = sorted(
        day
        for day in {np.datetime64(day, "D") for day in dates}
        if str(day) not in committed
    )
    if pending_dates:
        history = feature_history(events, pending_dates).withColumn(
            "as_of", expr("btrim(string(as_of), '+')")
        )
        table.write_parts(map(str, pending_dates), history)
    logger.info("built snapshots as of %s", list(map(str, pending_dates)))
    return pending_dates


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed snapshot for each date."""
    return VersionedTable(spark, path, "as_of").read(_SCHEMA)
