"""Test helpers for building small DataFrames and comparing results."""

import itertools
import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fadeout.schema import EVENT_SCHEMA, FEATURES, MATRIX_SCHEMA

# Monday, 7 October 2024, 00:00 UTC.
START_TS_MS = 1_728_259_200_000

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def event(user_id="1", ts=START_TS_MS, page="NextSong", session_id=1, **fields):
    return {
        "user_id": user_id,
        "ts": ts,
        "page": page,
        "session_id": session_id,
        **fields,
    }


def make_user(user_id, churned=0, gender="F", **features):
    default_features = dict.fromkeys(FEATURES, 0)
    return {
        "user_id": user_id,
        "churned": churned,
        "gender": gender,
        **default_features,
        **features,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_events_df(spark, events):
    return spark.createDataFrame(make_arrow_table(events, EVENT_SCHEMA), EVENT_SCHEMA)


def make_feature_matrix_df(spark, users):
    return spark.createDataFrame(make_arrow_table(users, MATRIX_SCHEMA), MATRIX_SCHEMA)


def write_parquet(path, rows, schema=EVENT_SCHEMA):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def run_sql(query, data_dir):
    """Run a DuckDB query and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted_rows(df):
    return _sort_rows(df.collect())


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_columns(df, expected):
    assert ", ".join(map(" ".join, df.dtypes)) == expected, df.dtypes


def assert_matches_sql(df, query, data_dir):
    columns, rows = run_sql(query, data_dir)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), rows)


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_input_rows(spark, action):
    """Run an action and return the number of rows its Spark jobs read from storage."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_shuffle_write_rows(spark, action):
    """Run an action and return the number of shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # A long-running session evicts skipped stages first. They did no work, so they are safe to omit.
    return [
        status_store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_rows(rows):
    """Sort rows by their non-float values first, so floating-point error cannot change the order."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_call(owner, name, number=1, after=False):
    """Patch a function to raise :class:`SimulatedJobFailure` before or after its nth call."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedJobFailure

    with mock.patch.object(owner, name, inject_failure):
        yield


@contextmanager
def setting(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
