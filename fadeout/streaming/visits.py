"""Streaming sessionization of events into visits, with a 30-minute inactivity timeout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from fadeout.functions.times import DAY_MS
from fadeout.operators.cleaning import clean_events
from fadeout.operators.sessions import merge_visits, build_partial_visits
from fadeout.runtime import cached
from fadeout.sources.versioned import VersionedTable
from fadeout.streaming.runner import StreamJob

_SCHEMA = "user_id string, start_ts bigint, end_ts bigint, n_events bigint, n_songs bigint, day bigint"


class Visits(StreamJob):
    """Merges each micro-batch into the affected day partitions of the visits table.

    Spark's session windows require a watermark, which would drop late events. Here, an arbitrarily late
    event can extend a visit or merge two, without retaining raw events. Visits are split at midnight
    on write and merged on read, so a batch only updates the partitions for its own days.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = VersionedTable(spark, f"{path}/table", "day")
        self._schema = StructType.fromDDL(_SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        return clean_events(source).select("user_id", "ts", "page")

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        # A partition's version tracks the last batch applied to it, so a replay skips committed days.
        version = int(batch_id) + 1
        with cached(
            build_partial_visits(batch_df).withColumn(
                "day", floor(col("start_ts") / DAY_MS)
            )
        ) as partial_visits:
            affected_days = [
                row.day for row in partial_visits.select("day").distinct().collect()
            ]
            versions = self._table.parts(map(str, affected_days))
            pending_days = [
                day for day in affected_days if versions.get(str(day), 0) < version
            ]
            existing = self._table.read(self._schema, map(str, pending_days))
            merged = merge_visits(
                existing.unionByName(
                    partial_visits.filter(col("day").isin(pending_days))
                ),
                by=["day"],
            )
            self._table.write_parts(
                map(str, pending_days), merged.hint("rebalance", "day"), version
            )

    def read(self) -> DataFrame:
        return merge_visits(self._table.read(self._schema))
