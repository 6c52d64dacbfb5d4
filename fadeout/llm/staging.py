"""Helpers for staging intermediate tables and joining per-document results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from fadeout.runtime import materialize

# Ids may be null or duplicated, so the join key combines the document id with a hash of its text.
DOCUMENT_KEY = ["id_key", "text_key"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute ``DOCUMENT_KEY`` for a documents table."""
    key_exprs = [coalesce(col("doc_id").cast("long"), lit(-(2**63))), xxhash64("text")]
    return [expr.alias(name) for name, expr in zip(DOCUMENT_KEY, key_exprs)]


def join_to_documents(
    documents: DataFrame,
    results: DataFrame,
    how: str = "left",
    once: bool = False,
    key: Sequence[Column] | None = None,
) -> DataFrame:
    """Join the columns of ``results`` onto the matching documents in a single shuffle.

    ``results`` must contain the columns named by ``key`` (default: ``DOCUMENT_KEY``). If ``once`` is set,
    documents are deduplicated on the join key. Staging ``results`` leaves a plain shuffle on both sides of
    the join, which lets adaptive query execution split partitions skewed by heavily duplicated rows.
    """
    key = key or key_columns()
    key_aliases = {
        name: unique_column_name(documents, name)
        for name in documents.select(*key).columns
    }
    result_columns = [name for name in results.columns if name not in key_aliases]
    join_keys = list(key_aliases.values())
    keyed_df = documents.withColumns(dict(zip(join_keys, key))).drop(*result_columns)
    if once:
        keyed_df = keyed_df.dropDuplicates(join_keys)
    return keyed_df.join(results.withColumnsRenamed(key_aliases), join_keys, how).drop(
        *join_keys
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
