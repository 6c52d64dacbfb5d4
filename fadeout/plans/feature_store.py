"""A persistent feature table, updated incrementally from event batches."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, inline
from pyspark.sql.types import StructType

from fadeout.functions.times import DAY_MS, WEEK_MS, epoch_millis, interval_index
from fadeout.operators import day_index
from fadeout.operators.cleaning import (
    clean_events,
    find_duplicate_candidates,
    deduplicate_new_events,
)
from fadeout.operators.features import (
    USER_AGGREGATES,
    USER_AGGREGATE_SCHEMA,
    features_from_aggregates,
    user_aggregates,
)
from fadeout.operators.increments import merge_aggregates, compute_increments
from fadeout.operators.skew import bloom_prefilter
from fadeout.plans.ingest import quarantine
from fadeout.runtime import WorkingTables, cached, materialize
from fadeout.schema import EVENT_COLUMNS, EVENT_SCHEMA, MATRIX_COLUMNS, MATRIX_SCHEMA
from fadeout.sources.json_events import parse_json_lines
from fadeout.sources.parsed import select_accepted
from fadeout.sources.versioned import KeyedTable, VersionedTable

logger = logging.getLogger(__name__)

_BASE_BATCH = "base"


class FeatureStore:
    """An incrementally maintained feature matrix over a base log and subsequent event batches.

    ``features`` stores each user's features, underlying aggregates and day index, so a batch only needs to
    compute its increments. ``events`` retains the batches, because a late-arriving event needs its session
    and adjacent events; the index identifies which batches and days to read. A user's session with a null
    ID spans all days, so its pages and artists are also stored separately in ``sessionless``.

    A batch is committed when its users are upserted; until then no index references its events. The base
    log is read in place and must not change. The better it is clustered by time, the less of it is scanned.
    """

    def __init__(
        self, spark: SparkSession, path: str, base_log: DataFrame | None = None
    ) -> None:
        self.path = path
        self._base = (
            None if base_log is None else clean_events(base_log.select(*EVENT_COLUMNS))
        )
        self._events = VersionedTable(spark, f"{path}/events", "batch")
        self._sessionless = VersionedTable(spark, f"{path}/sessionless", "batch")
        schema = StructType(
            [
                *MATRIX_SCHEMA,
                *USER_AGGREGATE_SCHEMA,
                *StructType.fromDDL(f"days {day_index.DAYS_TYPE}"),
            ]
        )
        self._users = KeyedTable(spark, f"{path}/features", ["user_id"], schema)

    def read(self) -> DataFrame:
        """Read the current feature matrix from storage."""
        return self._users.read().select(*MATRIX_COLUMNS)

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self._users.has(batch_id)

    def start(self) -> None:
        """Initialize the store from the base log, unless it is already initialized."""
        if self._users.is_new():
            if self._base is not None:
                self._begin_with(_BASE_BATCH, self._base)
        elif self.has(_BASE_BATCH) != (self._base is not None):
            raise ValueError(
                f"the store at {self.path} must keep the base log it was started with"
            )

    def add(self, batch_id: str, events: DataFrame, skip_repeats: bool = False) -> None:
        """Store cleaned events and upsert their users' features, unless the batch is already committed.

        With ``skip_repeats``, events are deduplicated within the batch and against the store.
        ``events`` is read several times and should be cached.
        """
        if batch_id == _BASE_BATCH:
            raise ValueError(f"the batch name {batch_id!r} is reserved")
        self.start()
        if self.has(batch_id):
            return
        if self._users.is_new():
            self._begin_with(
                batch_id,
                self._keep(batch_id, events.distinct() if skip_repeats else events),
            )
            return
        with WorkingTables():
            self._extend_with(batch_id, events, skip_repeats)

    def _extend_with(
        self, batch_id: str, events: DataFrame, skip_repeats: bool
    ) -> None:
        users = materialize(
            self._users.read(for_keys_of=events).select(
                "user_id", "days", *USER_AGGREGATES
            ),
            "users",
        )
        entries = users.select("user_id", inline("days"))
        read_plan = day_index.plan_history_read(
            day_index.build_day_entries(events, batch_id), entries
        )
        # Late events in a large batch touch most days, but only a few users' history is needed from each day.
        history = self._events_of(read_plan)
        events = self._keep(
            batch_id,
            (
                deduplicate_new_events(
                    events, find_duplicate_candidates(history, events)
                )
                if skip_repeats
                else events
            ),
        )
        same_day_history = bloom_prefilter(
            history, events, ["user_id", interval_index(DAY_MS)]
        )
        increments = compute_increments(
            events,
            session_history=history.unionByName(
                self._sessionless.read(EVENT_SCHEMA, read_plan.sessionless_batches)
            ),
            level_history=same_day_history.select("user_id", "ts", "level").unionByName(
                day_index.day_boundary_events(entries)
            ),
        )
        all_entries = entries.unionByName(day_index.build_day_entries(events, batch_id))
        self._commit(
            batch_id,
            events,
            merge_aggregates(users, increments),
            day_index.merge_entries_by_user(all_entries),
        )

    def _events_of(self, read_plan: day_index.ReadPlan) -> DataFrame:
        stored_events = self._events.read(EVENT_SCHEMA, read_plan.batches)
        if _BASE_BATCH in read_plan.batches:
            stored_events = stored_events.unionByName(self._base)
        return stored_events.filter(day_index.day_range_filter(read_plan.days))

    def _keep(self, batch_id: str, events: DataFrame) -> DataFrame:
        self._events.write(batch_id, events)
        return self._events.read(EVENT_SCHEMA, [batch_id])

    def _begin_with(self, batch_id: str, events: DataFrame) -> None:
        self._commit(
            batch_id,
            events,
            user_aggregates(events),
            day_index.collect_entries_by_user(
                day_index.build_day_entries(events, batch_id)
            ),
        )

    def _commit(
        self,
        batch_id: str,
        events: DataFrame,
        aggregates: DataFrame,
        day_entries: DataFrame,
    ) -> None:
        sessionless = events.filter("session_id IS NULL").select(
            "user_id", "page", "artist"
        )
        self._sessionless.write(batch_id, sessionless.distinct())
        indexed = aggregates.join(day_entries, "user_id")
        self._users.upsert(
            batch_id, features_from_aggregates(indexed, keep=[*USER_AGGREGATES, "days"])
        )
        logger.info("applied batch %s to the features at %s", batch_id, self.path)


def refresh_from_lines(
    store: FeatureStore, lines: DataFrame, batch_ms: int = WEEK_MS
) -> list[str]:
    """Apply raw JSON lines in batches by ``received_at``, and return the newly committed batch IDs.

    Redelivered events are deduplicated. Batch IDs are derived from the interval and its lines, so a
    committed batch is skipped, while an interval with new lines is reprocessed to add the missing events.
    """
    store.start()
    new_batch_ids = []
    for interval_id, n_lines, digest, start, end in _get_batch_intervals(
        lines, batch_ms
    ):
        batch_id = f"{interval_id}-{n_lines}-{digest}"
        if store.has(batch_id):
            continue
        batch_lines = lines.filter(
            f"received_at BETWEEN TIMESTAMP_NTZ'{start}' AND TIMESTAMP_NTZ'{end}'"
        )
        with cached(parse_json_lines(batch_lines)) as parsed:
            quarantine(parsed, f"{store.path}/quarantine", batch_id)
            store.add(
                batch_id, clean_events(select_accepted(parsed)), skip_repeats=True
            )
        new_batch_ids.append(batch_id)
    return new_batch_ids


def _get_batch_intervals(lines: DataFrame, batch_ms: int) -> list[Row]:
    """Return non-empty intervals, oldest first. A single one is halved so partial progress survives a failure."""

    def summarize_intervals(interval: Column) -> list[Row]:
        summaries = lines.groupBy(interval.alias("no")).agg(
            count("*").alias("n_lines"),
            expr("hex(bit_xor(xxhash64(line_id, received_at))) AS digest"),
            F.min("received_at").alias("start"),
            F.max("received_at").alias("end"),
        )
        return sorted(summaries.collect())

    intervals = summarize_intervals(floor(epoch_millis("received_at") / batch_ms))
    if len(intervals) != 1:
        return intervals
    midpoint = intervals[0].start + (intervals[0].end - intervals[0].start) // 2
    return summarize_intervals(expr(f"int(received_at > TIMESTAMP_NTZ'{midpoint}')"))
