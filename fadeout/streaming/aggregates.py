"""Streaming aggregations backed by Spark's state store, with changed rows upserted by key.

The state has one small row per hour or per user, and events are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from fadeout.functions.aggregates import count_page, first_page_ts, latest_value
from fadeout.functions.times import HOUR_MS, epoch_ms_to_timestamp_ntz, interval_index
from fadeout.operators.cleaning import clean_events
from fadeout.schema import ADVERT_PAGE, CANCELLATION_PAGE, ERROR_PAGE, SONG_PAGE
from fadeout.sources.versioned import KeyedTable
from fadeout.streaming.runner import StreamJob


class _RunningAggregate(StreamJob):
    output_mode = "update"
    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = KeyedTable(
            spark, f"{path}/table", self.keys, StructType.fromDDL(self.schema)
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        # A replayed batch has the same totals, but must still be executed so that Spark commits its state.
        self._table.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._table.read()


class HourlyActivity(_RunningAggregate):
    """Counts events, songs, adverts, errors and cancellations per UTC hour and subscription level."""

    keys = ("hour_start", "level")
    schema = (
        "hour_start timestamp_ntz, level string, n_events bigint, n_songs bigint, "
        "n_adverts bigint, n_errors bigint, n_cancellations bigint"
    )

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            clean_events(source)
            .groupBy(interval_index(HOUR_MS).alias("hour_start"), "level")
            .agg(
                count("*").alias("n_events"),
                count_page(SONG_PAGE).alias("n_songs"),
                count_page(ADVERT_PAGE).alias("n_adverts"),
                count_page(ERROR_PAGE).alias("n_errors"),
                count_page(CANCELLATION_PAGE).alias("n_cancellations"),
            )
            .withColumn(
                "hour_start", epoch_ms_to_timestamp_ntz(col("hour_start") * HOUR_MS)
            )
        )


class UserState(_RunningAggregate):
    """Tracks each user's first and last activity, latest known subscription level and churn status."""

    keys = ("user_id",)
    schema = (
        "user_id string, first_ts bigint, last_ts bigint, n_events bigint, level string, "
        "cancelled_ts bigint, churned bigint"
    )

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            clean_events(source)
            .groupBy("user_id")
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("n_events"),
                latest_value("level").alias("level"),
                first_page_ts(CANCELLATION_PAGE).alias("cancelled_ts"),
            )
            .withColumn("churned", col("cancelled_ts").isNotNull().cast("bigint"))
        )
