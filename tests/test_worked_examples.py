"""Tests that check reports on small datasets against hand-computed results."""

from datetime import date

import pytest

from fadeout.functions.frames import create_report_df
from fadeout.functions.times import DAY_MS
from fadeout.operators import activity, distributions, frequencies, profiling, retention
from fadeout.schema import CANCELLATION_PAGE, SUBMIT_DOWNGRADE_PAGE
from tests.support import (
    START_TS_MS,
    assert_same_rows,
    event,
    make_events_df,
    collect_sorted_rows,
)

FIRST_WEEK = date(2024, 10, 7)
SECOND_WEEK = date(2024, 10, 14)


@pytest.fixture(scope="module")
def events(spark):
    """Users a, b and c start in the first week and d in the second; a and b cancel."""
    event_specs = [
        ("a", 0),
        ("b", 0),
        ("c", 1),
        ("c", 1),
        ("d", 7, SUBMIT_DOWNGRADE_PAGE),
    ]
    event_specs += [("a", 2, CANCELLATION_PAGE), ("b", 8, CANCELLATION_PAGE)]
    return make_events_df(
        spark,
        (
            event(user_id, START_TS_MS + day * DAY_MS, *page)
            for user_id, day, *page in event_specs
        ),
    )


def values(spark, churners, non_churners=()):
    rows = [(1, float(x)) for x in churners] + [(0, float(x)) for x in non_churners]
    return create_report_df(spark, rows, "churned bigint, x double")


def test_weekly_churn(events):
    assert_same_rows(
        retention.weekly_churn_rate(events).collect(),
        [(FIRST_WEEK, 3, 1, 0, 1 / 3), (SECOND_WEEK, 2, 1, 1, 0.5)],
    )


def test_cohort_retention(events):
    expected = [
        (FIRST_WEEK, 0, 3, 3, 1.0),
        (FIRST_WEEK, 1, 3, 1, 1 / 3),
        (SECOND_WEEK, 0, 1, 1, 1.0),
    ]
    assert_same_rows(retention.cohort_retention(events).collect(), expected)


def test_survival_curve_censors_at_end_of_log(events):
    expected = [
        (1, 4, 0, 1, 1.0),
        (2, 3, 1, 0, 2 / 3),
        (7, 2, 0, 1, 2 / 3),
        (8, 1, 1, 0, 0.0),
    ]
    assert_same_rows(retention.survival_curve(events).collect(), expected)


def test_rolling_active_users_includes_days_without_events(events):
    _, daily, weekly = zip(
        *sorted(activity.rolling_active_users(events, spans=(1, 7)).collect())
    )
    assert daily == (2, 1, 1, 0, 0, 0, 0, 1, 1) and weekly == (
        2,
        3,
        3,
        3,
        3,
        3,
        3,
        3,
        3,
    )


def test_frequencies(events):
    assert collect_sorted_rows(frequencies.top_values(events, ["user_id"], 2)) == [
        ("user_id", 1, "a", 2),
        ("user_id", 2, "b", 2),
    ]
    assert collect_sorted_rows(
        frequencies.distinct_counts(events, ["page", "song"])
    ) == [("page", 3), ("song", 0)]
    assert collect_sorted_rows(frequencies.users_by_value(events, ["level"])) == [
        ("level", None, 4)
    ]


def test_rule_violation_counts_include_duplicate_rows(events):
    violations = {
        rule: n for rule, n in profiling.count_rule_violations(events).collect() if n
    }
    assert violations == {
        "song_incomplete": 4,
        "profile_incomplete": 7,
        "repeated_row": 1,
    }


def test_quartiles_are_interpolated(spark):
    summary_df = distributions.label_comparison(
        values(spark, [1, 2, 4, 13], [5]), ["x"]
    )
    assert collect_sorted_rows(summary_df) == [
        ("x", "churner", 4, 1, 1.75, 3, 6.25, 13, 5),
        ("x", "non-churner", 1, *[5] * 6),
    ]


def test_missing_user_statistics_default_to_zero(spark):
    labels_df = create_report_df(
        spark, zip("abcd", [1, 1, 1, 0]), "user_id string, churned bigint"
    )
    rows = [("a", "logouts", 4), ("b", "logouts", -2), ("unlabelled", "logouts", 9)]
    statistics_df = create_report_df(
        spark, rows, "user_id string, name string, value bigint"
    )
    assert_same_rows(
        distributions.compare_by_label(statistics_df, labels_df, ["name"]).collect(),
        [
            ("logouts", "churner", 3, 2, -2.0, -1.0, 0.0, 2.0, 4.0, 2 / 3),
            ("logouts", "non-churner", 1, 0, *[0.0] * 6),
        ],
    )


def test_feature_drift_computes_ks_statistic(spark):
    drift_df = distributions.feature_drift(
        values(spark, [1, 2, 3, 4]), values(spark, [3, 9]), ["x"]
    )
    assert collect_sorted_rows(drift_df) == [("x", 2.5, 6.0, 0.5)]


def test_auc_gives_ties_half_weight(spark):
    assert collect_sorted_rows(
        distributions.auc_by_feature(values(spark, [2, 3], [1, 2]), ["x"])
    ) == [("x", 0.875, 2, 2)]
