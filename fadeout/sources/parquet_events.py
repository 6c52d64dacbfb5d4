"""Read events from Parquet files that use either log column names or raw field names."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import StringType, StructField, StructType

from fadeout.schema import EVENT_FIELDS, KEY_COLUMNS

# Includes each field under both its log name and its raw name.
LOG_AND_RAW_SCHEMA = StructType(
    [
        StructField(name, dtype)
        for column, raw_name, dtype in EVENT_FIELDS
        for name in dict.fromkeys([column, raw_name])
    ]
)
# Default for a column missing from a file. No real ID, page or timestamp has this value.
_MISSING_COLUMN_SENTINEL = "-9223372036854775807"


def resolve_event_columns(stored_columns: Collection[str]) -> list[Column]:
    """Coalesce the log and raw names in ``stored_columns`` into log columns. Expects ``LOG_AND_RAW_SCHEMA``."""
    return [
        coalesce(
            *[
                name
                for name in dict.fromkeys([column, raw_name])
                if name in stored_columns
            ]
            or [column]
        ).alias(column)
        for column, raw_name, _ in EVENT_FIELDS
    ]


def require_key_columns(columns: Iterable[str], path: str) -> None:
    """Raise if the user ID, timestamp or page column is missing under both its log and raw names."""
    columns = set(columns)
    missing = [
        column
        for column, raw_name, _ in EVENT_FIELDS
        if column in KEY_COLUMNS and not columns & {column, raw_name}
    ]
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")


def read_parquet_events(reader: DataFrameReader, path: str) -> DataFrame:
    """Read events with their ``file_name``, resolving names per file. Raises if any file lacks a key column."""
    file_name = col("_metadata.file_path").alias("file_name")
    name_pairs = [
        (column, raw_name)
        for column, raw_name, _ in EVENT_FIELDS
        if column in KEY_COLUMNS
    ]
    key_fields = [
        field
        for field in LOG_AND_RAW_SCHEMA
        if any(field.name in pair for pair in name_pairs)
    ]
    by_file = (
        reader.schema(StructType(list(map(_with_default, key_fields))))
        .parquet(path)
        .groupBy(file_name)
    )
    key_presence = by_file.agg(
        *(
            expr(
                f"bool_or(NOT {key.name} <=> {_missing_sentinel_sql(key)}) AS {key.name}"
            )
            for key in key_fields
        )
    )
    if invalid_file := key_presence.filter(
        " OR ".join(f"NOT ({column} OR {raw_name})" for column, raw_name in name_pairs)
    ).first():
        require_key_columns(
            (key.name for key in key_fields if invalid_file[key.name]),
            invalid_file.file_name,
        )
    return (
        reader.schema(LOG_AND_RAW_SCHEMA)
        .parquet(path)
        .select(*resolve_event_columns(LOG_AND_RAW_SCHEMA.names), file_name)
    )


def _missing_sentinel_sql(field: StructField) -> str:
    return (
        f"'{_MISSING_COLUMN_SENTINEL}'"
        if field.dataType == StringType()
        else f"{_MISSING_COLUMN_SENTINEL}L"
    )


def _with_default(field: StructField) -> StructField:
    """Add a sentinel default, used only when a file lacks the column, to distinguish missing from null."""
    return StructField(
        field.name,
        field.dataType,
        metadata={"EXISTS_DEFAULT": _missing_sentinel_sql(field)},
    )
