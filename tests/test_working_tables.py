"""Tests that a WorkingTables scope deletes only its own intermediate tables on exit."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from fadeout.runtime import WorkingTables, map_concurrently, materialize


def write_working_table(spark, label):
    df = materialize(spark.range(3, numPartitions=1), label)
    return df, Path(urlparse(df.inputFiles()[0]).path).parent


def test_scope_deletes_only_its_own_tables(spark):
    _, earlier_dir = write_working_table(spark, "earlier")
    with WorkingTables():
        scoped_dirs = [
            table_dir
            for _, table_dir in map_concurrently(
                spark, lambda label: write_working_table(spark, label), "ab"
            )
        ]
        assert all(table_dir.exists() for table_dir in scoped_dirs)
    _, later_dir = write_working_table(spark, "later")
    assert (
        earlier_dir.exists()
        and later_dir.exists()
        and not any(table_dir.exists() for table_dir in scoped_dirs)
    )


def test_keep_only_transfers_table_to_enclosing_scope(spark):
    with WorkingTables():
        with WorkingTables() as scope:
            (_, first_dir), (result_df, second_dir) = write_working_table(
                spark, "first"
            ), write_working_table(spark, "second")
            scope.keep_only(result_df)
            assert not first_dir.exists()
        assert result_df.count() == 3
    assert not second_dir.exists()


def test_scope_rejects_derived_df_and_deletes_tables_on_failure(spark):
    with pytest.raises(
        ValueError, match="materialized inside the block"
    ), WorkingTables() as scope:
        df, table_dir = write_working_table(spark, "step")
        scope.keep_only(df)
        scope.keep_only(df.select("id"))
    assert not table_dir.exists()
