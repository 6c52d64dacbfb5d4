"""Tests for sessions, visits and page transitions."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from fadeout.functions.frames import create_report_df
from fadeout.functions.times import HOUR_MS, MINUTE_MS
from fadeout.operators import absorption, journeys, sessions
from fadeout.queries import behaviour, inputs
from fadeout.schema import CANCELLATION_PAGE
from tests.support import assert_same_rows, event, make_events_df, collect_sorted_rows


def test_feedback_is_attributed_to_latest_play_in_same_session(spark):
    events = [
        event(ts=0, page="Thumbs Down"),
        event(ts=1, artist="A"),
        event(ts=1, artist="B"),
        event(ts=1, page="Thumbs Up"),
        event(ts=2, artist="A", session_id=None),
        event(ts=7 * HOUR_MS, page="Add to Playlist"),
        event(ts=9 * HOUR_MS, page="Thumbs Up"),
        event(ts=9 * HOUR_MS + 1, artist=None),
        event(ts=11 * HOUR_MS, page="Thumbs Down"),
    ]
    feedback = sessions.artist_feedback(make_events_df(spark, events))
    assert collect_sorted_rows(feedback) == [("A", 2, 0, 0, 0), ("B", 1, 2, 0, 1)]


def test_funnel_ignores_conversions_before_entry(spark):
    events = [
        event("early", 1, "Submit Upgrade"),
        event("early", 2, "Upgrade"),
        event("same instant", 1, "Upgrade"),
        event("same instant", 1, "Submit Upgrade"),
        event("elsewhere", 1, "Upgrade"),
        event("elsewhere", 2, "Submit Upgrade", session_id=2),
    ]
    assert collect_sorted_rows(
        sessions.compute_funnel_conversion(make_events_df(spark, events))
    ) == [
        ("cancel", 0, 0, 0, 0, None),
        ("downgrade", 0, 0, 0, 0, None),
        ("upgrade", 3, 1, 3, 1, 1 / 3),
    ]


def test_visit_splits_only_when_inactivity_exceeds_thirty_minutes(spark):
    gap_ms = 30 * MINUTE_MS
    events = make_events_df(
        spark, (event(ts=ts) for ts in (5, 5 + gap_ms, 6 + 2 * gap_ms))
    )
    visits = sessions.merge_visits(sessions.build_partial_visits(events))
    assert_same_rows(
        visits.collect(),
        [("1", 5, 5 + gap_ms, 2, 2), ("1", 6 + 2 * gap_ms, 6 + 2 * gap_ms, 1, 1)],
    )


def iterate_markov_chain(events):
    pages_by_session = defaultdict(list)
    transitions = defaultdict(Counter)
    for row in sorted(events, key=lambda row: (row.ts, row.page)):
        pages_by_session[row.user_id, row.session_id].append(row.page)
    for pages in pages_by_session.values():
        for page, next_page in zip(pages, [*pages[1:], None]):
            transitions[page][next_page] += 1
    probs = defaultdict(float, {CANCELLATION_PAGE: 1.0})
    for _ in range(3000):
        for page in transitions.keys() - {CANCELLATION_PAGE}:
            probs[page] = (
                sum(n * probs[dst] for dst, n in transitions[page].items())
                / transitions[page].total()
            )
    return [
        (page, outgoing_counts.total(), probs[page])
        for page, outgoing_counts in transitions.items()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_cancellation_probabilities_match_iterative_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = iterate_markov_chain(inputs.events(spark, data_dir).collect())
    assert_same_rows(behaviour.cancellation_reach(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("block_pages", [100, 1])
def test_cancellation_probabilities_handle_cycles_and_terminal_pages(
    spark, block_pages
):
    paths = [
        ["Home", "Home", "Cancel", "Home", "Help"],
        ["Cancel", CANCELLATION_PAGE, "Help"],
    ]
    paths += [["Home"], ["Cancel"]] * 200
    events = make_events_df(
        spark,
        (
            event("1", ts, page, session_id)
            for session_id, path in enumerate(paths)
            for ts, page in enumerate(path)
        ),
    )
    actual = journeys.cancellation_probabilities(events, block_pages).collect()
    assert_same_rows(actual, iterate_markov_chain(events.collect()))
    assert ("Help", 2, 0.0) in actual and (CANCELLATION_PAGE, 1, 1.0) in actual


def test_multi_block_absorption_probabilities_match_dense_solution(spark):
    rng, n_pages = np.random.default_rng(0), 90
    counts = rng.integers(0, 4, (n_pages, n_pages + 1))
    states = [*map(str, range(n_pages)), None]
    transitions = [
        (states[src], states[dst], int(counts[src, dst]))
        for src, dst in zip(*counts.nonzero())
    ]
    transition_matrix = counts[:, :-1] / counts.sum(axis=1, keepdims=True)
    transition_matrix[0] = 0
    expected = np.linalg.solve(np.eye(n_pages) - transition_matrix, np.eye(n_pages)[0])

    transitions_df = create_report_df(
        spark, transitions, "state string, next string, n_moves bigint"
    )
    actual = absorption.absorption_probabilities(
        transitions_df, "0", block_states=40
    ).select("state", "chance")
    assert len(transitions) > 4000 and dict(actual.collect()) == pytest.approx(
        dict(zip(states, expected)), rel=1e-9
    )
    with pytest.raises(ArithmeticError, match="converge"):
        absorption.absorption_probabilities(
            transitions_df, "0", block_states=40, max_sweeps=1
        )
