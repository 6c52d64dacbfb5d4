"""Base class for streaming jobs that write micro-batches with ``foreachBatch``."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output table under one directory."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(
        self, source: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that stops after the available data, or repeats at an interval such as ``"5 minutes"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(str(batch_id), batch_df)
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data, wait for the query to terminate, and return the output table."""
        self.start(source).awaitTermination()
        return self.read()

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's transformations to the source stream."""

    @abstractmethod
    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""
