"""Test physical plan properties that only matter at scale and are not visible in query results."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from fadeout.operators import (
    cleaning,
    features,
    frequencies,
    journeys,
    labels,
    levels,
    sessions,
    skew,
    user_stats,
)
from fadeout.queries import inputs
from fadeout.schema import CANCELLATION_PAGE
from fadeout.sources.event_files import EventFiles
from tests.support import setting


@pytest.fixture
def events(spark, sample_dir):
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield inputs.events(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_feature_matrix_reads_seven_columns_in_three_scans_and_six_shuffles(
    events, plan_of
):
    plan = plan_of(features.feature_matrix(events))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(scan.count(":") for scan in scans) == [3, 3, 4]
    assert plan.count("Arguments: hashpartitioning") == 6
    assert not re.search(
        r"Python|Cartesian|NestedLoop|SinglePartition|windowspecdefinition\([^()]*ts#",
        plan,
    )
    assert set(re.findall(r"(\w+):", ",".join(scans))) == set(features.SOURCE_COLUMNS)


def test_level_changes_shuffle_events_once_by_slice(events, plan_of):
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\((\w+)#",
        plan_of(levels.count_level_changes(events)),
    )
    assert shuffle_keys == ["slice", "user_id"]


def test_deduplication_shuffles_only_hashes_of_existing_events(events, plan_of):
    plan = plan_of(cleaning.deduplicate_new_events(events.filter("ts > 0"), events))
    assert sorted(map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))) == [
        1,
        33,
    ]


def test_existing_events_are_hashed_once_after_semi_join(events, plan_of):
    new_events = events.filter("ts > 0")
    plan = plan_of(
        cleaning.deduplicate_new_events(
            new_events, cleaning.find_duplicate_candidates(events, new_events)
        )
    )
    assert plan.count("sha2(") == 2 and plan.rindex("sha2(") > plan.rindex("LeftSemi")


def test_headers_are_removed_without_shuffling_lines(spark, tmp_path, plan_of):
    (tmp_path / "export").write_text("header\nline")
    assert "hashpartitioning" not in plan_of(
        EventFiles(str(tmp_path), "csv", header=True).parse(spark)
    )


def test_churners_pushes_down_cancellation_filter(events, plan_of):
    assert f"EqualTo(page,{CANCELLATION_PAGE})" in plan_of(labels.churners(events))


@pytest.mark.parametrize(
    "operator",
    [
        labels.with_cancellations_ahead,
        sessions.artist_feedback,
        user_stats.time_features,
    ],
    ids=lambda operator: operator.__name__,
)
def test_time_ordered_windows_are_partitioned_by_slice(events, plan_of, operator):
    plan = plan_of(operator(events))
    partition_specs = re.findall(r"windowspecdefinition\(([^()]*?), ts#\d+L", plan)
    assert partition_specs and all(
        spec.startswith("slice#") for spec in partition_specs
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "operator", [frequencies.top_values, journeys.paths_before_cancellation]
)
def test_rank_limits_apply_before_shuffle(events, plan_of, operator):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(operator(events)))


def test_lookup_is_broadcast_only_within_size_limit(events, plan_of, monkeypatch):
    assert "BroadcastHashJoin" in plan_of(labels.with_user_label(events))
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    plan = plan_of(labels.with_user_label(events))
    assert re.search(r"hashpartitioning\(user_id#\d+, _salt#", plan)
    assert all(
        "_salts#" in columns
        for columns in re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    )


def test_salts_only_hot_keys_in_proportion_to_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 500)
    skewed_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 0, id % 20) AS key"
    )
    lookup_df = skewed_df.groupBy("key").agg(count("*").alias("n_rows"))
    shuffle_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "97",
    }
    with setting(
        spark, {f"spark.sql.{name}": value for name, value in shuffle_conf.items()}
    ):
        key_partitions = (
            skew.salted_join(skewed_df, lookup_df, "key")
            .select("key", spark_partition_id())
            .collect()
        )
    assert len(key_partitions) == 6000
    assert Counter(key for key, _ in set(key_partitions)) == {0: 6} | dict.fromkeys(
        range(1, 20, 2), 1
    )


def test_duplicate_events_are_distributed_evenly_across_salts(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 400)
    duplicates = spark.range(0, 6400, numPartitions=16).select(lit(5).alias("ts"))
    key_counts = duplicates.groupBy("ts").agg(count("*").alias("n_rows"))
    salted, _ = skew.with_salts(duplicates, key_counts, "ts", key_counts)
    assert [n for _, n in salted.groupBy("_salt").count().collect()] == [400] * 16
