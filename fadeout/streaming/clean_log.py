"""Streaming ingestion of JSON lines into a cleaned, typed and deduplicated event log."""

from pyspark.sql import DataFrame

from fadeout.operators.cleaning import clean_events
from fadeout.plans.ingest import quarantine
from fadeout.runtime import cached
from fadeout.schema import EVENT_COLUMNS
from fadeout.sources.event_log import merge_events, read_loads
from fadeout.sources.json_events import parse_json_lines
from fadeout.sources.parsed import select_accepted
from fadeout.streaming.runner import StreamJob


class CleanLog(StreamJob):
    """Appends deduplicated events from identified users to ``log``, and rejected lines to ``quarantine``.

    Duplicates can arrive arbitrarily late, so stateful deduplication would need unbounded state.
    Instead, each batch is deduplicated against the matching date partitions of the log.
    """

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_json_lines(source)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            quarantine(batch_df, f"{self.path}/quarantine", batch_id)
            merge_events(
                clean_events(select_accepted(batch_df)), f"{self.path}/log", batch_id
            )

    def read(self) -> DataFrame:
        return read_loads(self.spark, f"{self.path}/log").select(*EVENT_COLUMNS)
