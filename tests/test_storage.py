"""Tests for versioned tables, keyed tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from fadeout.functions.frames import create_report_df
from fadeout.runtime import cached, materialize, run_concurrently, scratch_path
from fadeout.sources.versioned import KeyedTable, VersionedTable
from tests.support import get_file_mtimes, collect_sorted_rows, write_parquet

SCHEMA = StructType().add("key", "string").add("n", "long")


def make_df(spark, *rows):
    return create_report_df(spark, rows, "key string, n bigint")


def make_mock_session(master, checkpoint_dir):
    conf = {"spark.checkpoint.dir": checkpoint_dir}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_overwritten_partition_is_retained_but_hidden_from_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "part")
    table.write("a", make_df(spark, ("a", 1)))
    table.write("b", make_df(spark, ("b", 1)))
    files_before = {
        (path.name, mtime) for path, mtime in get_file_mtimes(tmp_path).items()
    }
    table.write("a", make_df(spark, ("a", 2)))
    assert collect_sorted_rows(table.read(SCHEMA)) == [("a", 2), ("b", 1)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select("key", "n")
    ) == [("a", 2), ("b", 1)]
    assert table.parts() == {"a": 2, "b": 1}
    assert files_before <= {
        (path.name, mtime) for path, mtime in get_file_mtimes(tmp_path).items()
    }


def test_read_ignores_uncommitted_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "part")
    table.write("a", make_df(spark, ("a", 1)))
    write_parquet(
        tmp_path / "part=a/version=2/half.parquet", [{"key": "a", "n": 99}], SCHEMA
    )
    with pytest.raises(PySparkException):
        table.write(
            "a", spark.range(2).select(raise_error("lost").cast("string").alias("key"))
        )
    assert collect_sorted_rows(table.read(SCHEMA)) == [("a", 1)]
    table.write_parts(
        ["a", "empty"], make_df(spark, ("a", 3)).withColumn("part", col("key"))
    )
    assert collect_sorted_rows(table.read(SCHEMA)) == [("a", 3)]
    assert set(table.parts()) == {"a", "empty"}


@pytest.mark.parametrize("name", ["", "../other", "a*", "a=b"])
def test_write_rejects_unsafe_partition_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        VersionedTable(spark, str(tmp_path), "part").write(name, make_df(spark))


@pytest.mark.parametrize("compact_after", [1, 2, 16])
def test_upsert_replaces_all_rows_for_key(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_after)
    assert collect_sorted_rows(table.read()) == []
    table.upsert("9", make_df(spark, ("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.upsert("10", make_df(spark, ("a", 3), (None, 2)))
    table.upsert("nothing", make_df(spark))
    table.upsert("11", make_df(spark, ("b", 4), ("b", 5), ("c", 6)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 3),
        ("b", 4),
        ("b", 5),
        ("c", 6),
        (None, 2),
    ]
    assert collect_sorted_rows(
        table.read(for_keys_of=make_df(spark, ("a", 0), ("a", 0)))
    ) == [("a", 3)]
    assert all(map(table.has, ["9", "10", "nothing", "11"])) and not table.has("12")
    assert len(list(tmp_path.glob("batch=*/version=*"))) <= compact_after + 1


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    first_path = scratch_path(session, "job")
    second_path = scratch_path(session, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_mock_session(master, None), "job")


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(
        spark.range(5).selectExpr("id", "uuid() AS token"), "tokens"
    )
    assert materialized_df.inputFiles() and materialized_df.count() == 5


def test_cached_unpersists_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_concurrently(spark, [df.count, lambda: 1 / 0])
    assert not df.is_cached
