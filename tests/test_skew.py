"""Tests that the bucketed and salted operators return the same rows as a plain window or join."""

import random
import sys

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lead, lit

from fadeout.functions.frames import create_report_df
from fadeout.operators import skew
from fadeout.schema import SESSION_KEY
from tests import awkward
from tests.support import make_events_df, collect_sorted_rows


@pytest.fixture(scope="module")
def instants(spark):
    return (
        make_events_df(spark, awkward.log())
        .select(*SESSION_KEY, "ts", "page")
        .distinct()
    )


def test_with_lead_matches_plain_window_across_buckets(instants):
    window = Window.partitionBy(*SESSION_KEY).orderBy("ts", "page")
    expected_df = instants.withColumn("next", lead("page").over(window))
    assert collect_sorted_rows(
        skew.with_lead(instants, SESSION_KEY, "page", "next")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_join_per_user_matches_plain_join(spark, instants, how, either_join):
    lookup_df = create_report_df(
        spark, [("hot", 1), ("2", 2), ("absent", 3)], "user_id string, n int"
    )
    joined_df = skew.join_per_user(instants, lookup_df, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        instants.join(lookup_df, "user_id", how)
    )


def test_running_totals_are_correct_across_magnitudes(spark):
    rng = random.Random(0)
    magnitudes = {0.0, 5e-324, 1.0, 1 + 2**-52, sys.float_info.max, float("inf")}
    magnitudes |= {rng.random() * 10.0 ** rng.randint(-9, 9) for _ in range(200)}
    magnitudes |= {0.25 + rng.random() * 1e-4 for _ in range(200)}
    values = sorted(magnitudes | {-magnitude for magnitude in magnitudes})
    df = create_report_df(
        spark, [(k, v) for k in "ab" for v in values], "key string, value double"
    )
    bucket = skew.log_scale_bucket("value")
    totals = skew.with_running_totals(
        df, ["key"], bucket, ["value"], {"n": lit(1)}
    ).collect()
    assert len(totals) == 2 * len(values)
    assert all(
        values[row.n_so_far - 1] == row.value and row.n_total == len(values)
        for row in totals
    )


def test_positions_match_sort_order_with_many_ties(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 17) AS score")
    ranked_rows = skew.with_position(df, [desc("score"), "id"]).collect()
    sorted_rows = sorted(ranked_rows, key=lambda row: (-row.score, row.id))
    assert [row.position for row in sorted_rows] == list(range(3000))


def test_random_positions_are_a_deterministic_permutation(spark):
    users_df = spark.range(900).selectExpr(
        "string(id) AS user_id", "int(id < 300) AS churned"
    )
    ranked_df = skew.with_random_position(users_df, ["churned"], seed=1)
    churners = ranked_df.filter("churned = 1").collect()
    assert sorted(row.position for row in churners) == list(range(300))
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        skew.with_random_position(users_df.repartition(3), ["churned"], 1)
    )
