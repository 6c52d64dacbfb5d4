"""Incremental updates to the feature matrix from the event stream."""

from pyspark.sql import DataFrame

from fadeout.operators.cleaning import clean_events
from fadeout.operators.features import SOURCE_COLUMNS
from fadeout.plans.feature_store import FeatureStore
from fadeout.runtime import cached
from fadeout.streaming.runner import StreamJob


class LiveFeatures(StreamJob):
    """Writes each micro-batch to a :class:`FeatureStore`, which upserts the affected users."""

    def transform(self, source: DataFrame) -> DataFrame:
        return clean_events(source).select(*SOURCE_COLUMNS)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            FeatureStore(self.spark, self.path).add(batch_id, batch_df)

    def read(self) -> DataFrame:
        return FeatureStore(self.spark, self.path).read()
