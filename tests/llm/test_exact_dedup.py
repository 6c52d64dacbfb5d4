"""Tests for exact deduplication and its Bloom filter."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, sha2

from fadeout.llm import exact_dedup
from fadeout.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from fadeout.runtime import checkpoint
from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_multiset,
    make_documents_df,
    physical_plan,
)

LONG_TEXT = "long " * 200_000
ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (6, "a"),
        (7, LONG_TEXT),
        (8, LONG_TEXT + "!"),
    ],
    *[(9, "tie"), (9, "tie"), (None, "tie"), (None, "nameless"), (None, "nameless")],
    *((100 + i, "hot") for i in range(51)),
]
EXPECTED_KEPT_IDS = Counter([2, 4, 5, 6, 7, 8, 9, None, 150])


@pytest.mark.parametrize("filter_words", [1, exact_dedup.MAX_FILTER_WORDS])
def test_groups_are_independent_of_bloom_filter_size(spark, filter_words):
    groups_df = find_duplicate_groups(make_documents_df(spark, ROWS), filter_words)
    assert collect_multiset(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [
            *[(1, 2, 2, False), (2, 2, 2, True), (3, 6, 2, False), (6, 6, 2, True)],
            *((doc_id, doc_id, 1, True) for doc_id in (4, 5, 7, 8)),
            *[(9, 9, 3, True), (9, 9, 3, False), (None, 9, 3, False)],
            *[(None, None, 2, True), (None, None, 2, False)],
            *((100 + i, 150, 51, i == 50) for i in range(51)),
        ]
    )


def test_dedup_preserves_columns_and_shuffles_only_candidates(spark):
    documents_df = checkpoint(make_documents_df(spark, ROWS))
    deduped_df = drop_exact_duplicates(documents_df)
    plan = physical_plan(deduped_df)
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )
    assert (
        deduped_df.columns == documents_df.columns
        and Counter(row.doc_id for row in deduped_df.collect()) == EXPECTED_KEPT_IDS
    )
    assert_extra_columns_unchanged(deduped_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    text_expr = "string(if(id < 2500, -floor(sqrt(id)), id))"
    digests_df = spark.range(1, 40_000).select(
        "id", sha2(expr(text_expr), 256).alias("text_sha256")
    )
    filter_df = exact_dedup.build_duplicate_filter(digests_df, 64)
    candidate_ids = {
        row.id
        for row in exact_dedup._split_by_bloom_filter(digests_df, filter_df, 64)[
            1
        ].collect()
    }
    assert (
        filter_df.count() <= 64
        and candidate_ids >= set(range(1, 2500))
        and len(candidate_ids) < 2800
    )
