"""Tests for source mixing: hand-computed targets and fair scheduling."""

import random
from collections import Counter

import pytest

from fadeout.llm.mixing import mix_sources
from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_multiset,
    make_documents_df,
)

MAX_DOC_LENGTH = 12
# 2000 words in total. With weights 5, 2, 1 and 5, "B" hits the three-epoch cap first, then the null source.
SIZES = {"B": 40, "a": 1500, "é": 260, None: 200}
TARGETS = {"B": 120, "a": 1280 * 2 / 3, "é": 1280 / 3, None: 600}


def make_corpus():
    rng = random.Random(2)
    rows = [(1, None, None, "a"), (None, " \n", None, "é")]
    for source, remaining_words in SIZES.items():
        while remaining_words:
            n_words = min(remaining_words, rng.randint(1, MAX_DOC_LENGTH))
            rows.append(
                (rng.choice([None, 7, len(rows)]), "w\u00a0x\t" * n_words, None, source)
            )
            remaining_words -= n_words
    return rows


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(make_documents_df(spark, make_corpus()), (5, 2, 1))


def test_targets_are_capped_and_met_within_one_document(mix):
    report = mix.report().collect()
    sampled_words = Counter()
    assert len(report) == len(make_corpus())
    for row in report:
        assert (row.source_size, row.target) == (
            SIZES[row.source],
            pytest.approx(TARGETS[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source] += row.taken
    assert 2000 - MAX_DOC_LENGTH < sampled_words.total() <= 2000
    assert sampled_words == pytest.approx(TARGETS, abs=MAX_DOC_LENGTH)


def test_schedule_follows_weighted_fair_queueing(mix):
    rows = mix.schedule.orderBy("position").collect()
    scheduled_words = Counter()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert [row.finish for row in rows] == sorted(row.finish for row in rows)
    for row in rows:
        assert row.epoch == scheduled_words[row.source] // SIZES[row.source]
        scheduled_words[row.source] += row.size
        assert row.finish == pytest.approx(
            scheduled_words[row.source] / TARGETS[row.source]
        )


def test_documents_appear_once_per_schedule_entry(mix):
    mixed_df = mix.documents(numbered=True)
    assert collect_multiset(
        mixed_df, "doc_id", "source", "position"
    ) == collect_multiset(mix.schedule, "doc_id", "source", "position")
    assert_extra_columns_unchanged(mixed_df.collect())


def test_schedule_is_independent_of_partitioning(spark, mix):
    repartitioned_mix = mix_sources(
        make_documents_df(spark, make_corpus()[::-1], n_partitions=7), (5, 2, 1)
    )
    columns = "position", "doc_id", "source", "size"
    assert collect_multiset(repartitioned_mix.schedule, *columns) == collect_multiset(
        mix.schedule, *columns
    )


def test_named_weights_with_budget_exceeding_epoch_caps(spark):
    capped_mix = mix_sources(
        make_documents_df(spark, make_corpus()), {"B": 1, None: 9, "x": 3}, max_epochs=2
    )
    assert dict(capped_mix.report().groupBy("source").sum("taken").collect()) == {
        "B": 80,
        "a": 0,
        "é": 0,
        None: 400,
    }
