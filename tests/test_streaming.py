"""Streams end up equal to the batch result, whatever the order, the batches and the stops."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from fadeout.functions.times import DAY_MS
from fadeout.plans.ingest import read_quarantine
from fadeout.queries import features_sql, streams_sql
from fadeout.sources import filesystem
from fadeout.sources.tables import SCHEMAS, stream_table, table_path
from fadeout.sources.versioned import KeyedTable
from fadeout.streaming import clean_log
from fadeout.streaming.aggregates import HourlyActivity, UserState
from fadeout.streaming.features import LiveFeatures
from fadeout.streaming.visits import Visits
from tests import awkward
from tests.support import (
    assert_matches_sql,
    event,
    get_file_mtimes,
    make_events_df,
    collect_sorted_rows,
    stop_at_call,
    write_parquet,
)

JOBS = {
    clean_log.CleanLog: ("json_lines", streams_sql.DISTINCT_CLEAN_EVENTS),
    HourlyActivity: ("listen_log", streams_sql.HOURLY_ACTIVITY),
    UserState: ("listen_log", streams_sql.USER_STATE),
    LiveFeatures: ("listen_log", features_sql.FEATURE_MATRIX),
    Visits: ("listen_log", streams_sql.VISITS),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stream_survives_late_events_and_two_stops(spark, tmp_path, job):
    table, statement = JOBS[job]
    data_dir = str(tmp_path / "tables")
    output = str(tmp_path / "output")
    rows = awkward.make_tables()[table]
    random.Random(0).shuffle(rows)

    def deliver(no):
        write_parquet(
            f"{table_path(data_dir, table)}/{no}.parquet", rows[no::3], SCHEMAS[table]
        )

    def run():
        source = stream_table(spark, data_dir, table, batch_bytes=1)
        return job(spark, output).catch_up(source)

    deliver(0)
    deliver(1)
    with stop_at_call(job, "store", number=2, after=True), pytest.raises(
        StreamingQueryException
    ):
        run()
    run()

    deliver(2)
    # Visits are stopped when some of the batch's days are stored and one lacks only its marker.
    last_steps = {
        clean_log.CleanLog: (clean_log, "merge_events"),
        Visits: (filesystem, "touch", 2),
    }
    with stop_at_call(*last_steps.get(job, (KeyedTable, "upsert"))), pytest.raises(
        StreamingQueryException
    ):
        run()

    assert_matches_sql(run(), statement, data_dir)
    if job is clean_log.CleanLog:
        quarantined = read_quarantine(spark, f"{output}/quarantine").collect()
        bad_lines = awkward.MALFORMED_JSON + awkward.INVALID_JSON
        assert sorted(row.body for row in quarantined) == sorted(bad_lines)


def test_a_batch_of_visits_leaves_other_days_alone(spark, tmp_path):
    visits = Visits(spark, str(tmp_path))
    visits.store("0", make_events_df(spark, [event(ts=5), event(ts=DAY_MS - 1)]))
    before = get_file_mtimes(tmp_path / "table/day=0")
    visits.store("1", make_events_df(spark, [event(ts=DAY_MS)]))
    assert before and get_file_mtimes(tmp_path / "table/day=0") == before
    assert collect_sorted_rows(visits.read()) == [
        ("1", 5, 5, 1, 1),
        ("1", DAY_MS - 1, DAY_MS, 2, 2),
    ]
