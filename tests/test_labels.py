"""Tests for cleaning, labelling and the train/test split, using hand-computed cases."""

import math

import pytest

from fadeout.functions.times import DAY_MS, HOUR_MS
from fadeout.operators import labels, splitting
from fadeout.operators.cleaning import clean_events
from fadeout.schema import CANCELLATION_PAGE
from tests.support import START_TS_MS, event, make_events_df, collect_sorted_rows


def test_cleaning_drops_only_null_and_blank_user_ids(spark):
    blank_ids = [None, "", " ", "\t", "\u00a0", "\u0085", "\u2003\u3000"]
    valid_ids = ["7", " 7", "7\t", "~~", "\u200b", "\x1f", "\u00e9"]
    cleaned_df = clean_events(make_events_df(spark, map(event, blank_ids + valid_ids)))
    assert sorted(row.user_id for row in cleaned_df.collect()) == sorted(valid_ids)


def test_event_labels_count_cancellations_at_or_after_each_event(spark):
    history = [
        (0, "Home", 3),
        (1, "Home", 3),
        (1, CANCELLATION_PAGE, 3),
        (2, "Home", 2),
        (900, CANCELLATION_PAGE, 2),
        (900, CANCELLATION_PAGE, 2),
        (901, "Home", 0),
    ]
    events_df = make_events_df(
        spark, (event("a", hour * HOUR_MS, page) for hour, page, _ in history)
    )
    labelled_rows = labels.with_cancellations_ahead(events_df).collect()
    assert sorted(
        (row.ts // HOUR_MS, row.page, row.churned) for row in labelled_rows
    ) == sorted(history)
    assert collect_sorted_rows(labels.user_labels(events_df)) == [("a", 1)]


def test_single_final_cancellation_is_not_a_label_conflict(spark):
    events = [event("tidy", 1), event("tidy", 2), event("tidy", 2, CANCELLATION_PAGE)]
    events += [event("went on", 1, CANCELLATION_PAGE), event("went on", 5)]
    conflicts_df = labels.label_conflicts(make_events_df(spark, events))
    assert collect_sorted_rows(conflicts_df) == [
        ("went on", 0, 1, 5, 5),
        ("went on", 1, 1, 1, 1),
    ]


def test_horizon_windows_are_start_inclusive_and_end_exclusive(spark):
    events = [
        event(user_id, START_TS_MS - 1) for user_id in ("at cutoff", "at end", "before")
    ]
    events += [
        event("at cutoff", START_TS_MS, CANCELLATION_PAGE),
        event("at end", START_TS_MS + 14 * DAY_MS, CANCELLATION_PAGE),
        event("before", START_TS_MS - 100 * DAY_MS, CANCELLATION_PAGE),
        event("just recent", START_TS_MS - 28 * DAY_MS),
        event("too old", START_TS_MS - 28 * DAY_MS - 1),
    ]
    labels_df = labels.build_horizon_labels(make_events_df(spark, events)).filter(
        "cutoff >= '2024-10-07'"
    )
    assert collect_sorted_rows(labels_df.drop("cutoff")) == [
        ("at cutoff", 1, 1),
        ("at end", 1, 0),
        ("just recent", 1, 0),
    ]


def test_split_ratio_holds_for_each_label(spark):
    users_df = spark.range(20_000).selectExpr(
        "string(id) AS user_id", "int(id % 5 = 0) AS churned"
    )
    split_counts_df = (
        splitting.with_split(users_df)
        .groupBy("churned")
        .pivot("split", ["train", "test"])
        .count()
    )
    for _, n_train, n_test in split_counts_df.collect():
        n_users = n_train + n_test
        assert abs(n_train - 0.8 * n_users) <= 1 + 1.6 * math.sqrt(n_users)


def test_split_assignment_depends_only_on_user_id_and_seed(spark):
    users_df = spark.range(500).selectExpr("string(id) AS user_id")
    assignments = set(collect_sorted_rows(splitting.with_split(users_df)))
    assert (
        set(
            collect_sorted_rows(splitting.with_split(users_df.repartition(7).limit(90)))
        )
        <= assignments
    )
    assert (
        set(collect_sorted_rows(splitting.with_split(users_df, seed=11))) != assignments
    )


def test_out_of_range_train_share_is_rejected(spark):
    with pytest.raises(ValueError, match="train_share"):
        splitting.with_split(make_events_df(spark, []), train_share=80)


def test_event_labels_cover_all_salt_buckets_of_skewed_hour(spark, either_join):
    events = (
        [event(ts=1)] * 90 + [event(ts=2, page=CANCELLATION_PAGE)] + [event(ts=3)] * 60
    )
    labelled_df = labels.with_cancellations_ahead(
        make_events_df(spark, events).repartition(6)
    )
    assert collect_sorted_rows(labelled_df.groupBy("ts", "churned").count()) == [
        (1, 1, 90),
        (2, 1, 1),
        (3, 0, 60),
    ]
