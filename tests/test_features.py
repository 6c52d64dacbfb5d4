"""Tests for the feature matrix, its point-in-time history and incremental updates."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from fadeout.functions.times import HOUR_MS, midnight_ms
from fadeout.operators import features, levels
from fadeout.operators.cleaning import clean_events
from fadeout.operators.increments import merge_aggregates, compute_increments
from tests import awkward
from tests.support import assert_same_rows, event, make_events_df, collect_sorted_rows


def test_page_averages_exclude_sessions_without_the_page(spark):
    events = [event(session_id=1, artist=artist) for artist in "AAB"]
    events += [event(session_id=None, artist="A"), event(session_id=None, page="Home")]
    events += [event(session_id=2, page="Submit Upgrade")] * 2
    (row,) = features.feature_matrix(make_events_df(spark, events)).collect()
    assert row.avg_num_of_songs_per_session == 2.0
    assert row.avg_num_of_visits_to_home_per_session == 1.0
    assert row.avg_num_of_adverts_per_session == 0.0
    assert row.avg_num_of_artists_per_session == 1.67
    assert (row.num_of_upgrades_submitted, row.churned, row.gender) == (2, 0, None)


def test_averages_round_half_up(spark):
    events_df = make_events_df(spark, (event(session_id=i % 200) for i in range(201)))
    assert (
        features.feature_matrix(events_df).first().avg_num_of_songs_per_session == 1.01
    )


def test_gender_change_does_not_split_session(spark):
    events = [
        event(ts=1, gender="X"),
        event(ts=2, gender="F"),
        event(ts=2, gender="M"),
        event(ts=3),
    ]
    (row,) = features.feature_matrix(make_events_df(spark, events)).collect()
    assert (row.gender, row.avg_num_of_songs_per_session) == ("M", 4.0)


@pytest.mark.parametrize("step_ms", [1, HOUR_MS // 2, 5 * HOUR_MS])
def test_level_change_across_null_is_not_counted_but_starts_new_period(spark, step_ms):
    history = ["free", None, "paid", "paid", "free", "paid"]
    events_df = make_events_df(
        spark, (event(ts=i * step_ms, level=level) for i, level in enumerate(history))
    )
    assert collect_sorted_rows(levels.count_level_changes(events_df)) == [("1", 2)]
    assert collect_sorted_rows(
        levels.build_level_periods(events_df).drop("user_id")
    ) == [
        (1, "free", 0, 2 * step_ms, 1),
        (2, "paid", 2 * step_ms, 4 * step_ms, 2),
        (3, "free", 4 * step_ms, 5 * step_ms, 1),
        (4, "paid", 5 * step_ms, None, 1),
    ]


def test_feature_history_is_point_in_time_correct(spark):
    events_df = clean_events(make_events_df(spark, awkward.log()))
    dates = [date(2024, 10, 7), date(2024, 10, 8), date(2024, 11, 1), date(2024, 11, 2)]
    history = features.feature_history(events_df, dates[::-1]).collect()
    for as_of in dates:
        expected_df = features.feature_matrix(
            events_df.filter(col("ts") < midnight_ms(as_of))
        )
        assert_same_rows(
            [row[1:] for row in history if row.as_of == as_of], expected_df.collect()
        )


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_aggregates_match_full_recompute(spark, seed, either_join):
    events = awkward.random_events(400, seed)
    random.Random(seed).shuffle(events)
    new_df, existing_df = (
        clean_events(make_events_df(spark, batch))
        for batch in (events[:60], events[60:])
    )
    increments_df = compute_increments(new_df, existing_df, existing_df)
    updated_df = merge_aggregates(features.user_aggregates(existing_df), increments_df)
    expected_df = features.user_aggregates(existing_df.union(new_df)).select(
        *updated_df.columns
    )
    assert collect_sorted_rows(updated_df) == collect_sorted_rows(expected_df)


def test_late_null_level_decrements_level_change_count(spark):
    existing_df = make_events_df(
        spark, [event(ts=0, level="free"), event(ts=9 * HOUR_MS, level="paid")]
    )
    late_df = make_events_df(spark, [event(ts=HOUR_MS)])
    assert (
        compute_increments(late_df, existing_df, existing_df).first().n_level_changes
        == -1
    )
