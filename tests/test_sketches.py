"""Check that sketch estimates are within their stated error bounds of the exact results."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from fadeout.functions.times import DAY_MS
from fadeout.operators import sketches
from fadeout.queries import exploration, features, inputs
from fadeout.schema import CATEGORY_COLUMNS, FEATURES
from tests.brute_force import read_files
from tests.support import event, make_events_df, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_counts(spark, data_dir):
    events = inputs.events(spark, data_dir).toPandas()
    actual = {
        row[0]: row[1:]
        for row in exploration.approx_distinct_counts(spark, data_dir).collect()
    }
    assert actual == {
        c: (events[c].count(), approx_estimate(events[c].nunique()))
        for c in CATEGORY_COLUMNS
    }


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    events = make_events_df(spark, [event(artist=""), event(artist=None)])
    actual = sketches.approx_distinct_counts(events, ["artist", "song"])
    assert collect_sorted_rows(actual) == [("artist", 1, 1), ("song", 0, 0)]


def test_distinct_estimate_is_independent_of_duplicates_and_row_order(spark):
    users = spark.range(60_000).selectExpr("string(id) AS user_id")
    variants = [users.coalesce(1), users, users.union(users).repartition(5)]
    estimates = {
        sketches.approx_distinct_counts(df, ["user_id"]).first()[2] for df in variants
    }
    assert list(estimates) == [approx_estimate(60_000)]


def test_active_users(spark, data_dir):
    events = inputs.events(spark, data_dir).select("user_id", "ts").collect()
    user_days = [
        (user_id, date(1970, 1, 1) + timedelta(ts // DAY_MS)) for user_id, ts in events
    ]
    first_day = min((day for _, day in user_days), default=None)
    users_by_period = defaultdict(list)
    for user_id, day in user_days:
        week_start = day - timedelta(day.weekday())
        period_starts = {
            "day": day,
            "week": week_start,
            "month": day.replace(day=1),
            "all": first_day,
        }
        for period in period_starts.items():
            users_by_period[period].append(user_id)
    actual = {
        row[:2]: row[2:]
        for row in exploration.approx_active_users(spark, data_dir).collect()
    }
    assert actual == {
        period: (len(ids), approx_estimate(len(set(ids))))
        for period, ids in users_by_period.items()
    }


def assert_frequent_values(actual, events):
    for column in events.columns:
        counts = events[column].value_counts()
        total = counts.sum()
        reported = [row for row in actual if row.column_name == column]
        assert set(counts[counts >= 0.005 * total].index) <= {
            row.value for row in reported
        }
        for row in reported:
            assert row.n_total == total and counts[row.value] >= 0.0025 * total
            assert abs(row.approx_rows - counts[row.value]) <= 0.0025 * total


def test_frequent_values(spark, data_dir):
    events = inputs.events(spark, data_dir).select(
        "user_id", "artist", "song", "location"
    )
    actual = exploration.approx_frequent_values(spark, data_dir).collect()
    assert_frequent_values(actual, events.toPandas())


def test_detects_value_at_support_threshold_in_long_tail(spark):
    song_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 401 = 1 THEN 'rare' ELSE string(id) END AS song"
    events = spark.range(200_000).selectExpr(song_expr)
    actual = sketches.approx_frequent_values(events, ["song"]).collect()
    assert [row.value for row in actual] == [""]
    assert_frequent_values(actual, events.toPandas())


def test_quartiles(spark, data_dir):
    train, _ = read_files(data_dir)
    actual = features.approx_label_quartiles(spark, data_dir).collect()
    assert len(actual) == len(FEATURES) * train.churned.nunique()
    for row in actual:
        values = train[train.churned == row.churned][row.feature]
        assert (row.n_users, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
