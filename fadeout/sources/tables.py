"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fadeout.schema import EVENT_SCHEMA, MATRIX_SCHEMA

# Each micro-batch is cached while it is written, so it should fit in memory on a modest cluster.
MAX_BATCH_BYTES = 16 * 2**30


def _line_origin_schema() -> StructType:
    return (
        StructType()
        .add("line_id", "long")
        .add("file_name", "string")
        .add("line_no", "long")
    )


SCHEMAS = {
    # The stored event log, one row per request.
    "listen_log": EVENT_SCHEMA,
    # Raw lines from landed JSON files and delimited exports.
    "json_lines": _line_origin_schema()
    .add("received_at", "timestamp_ntz")
    .add("body", "string"),
    "csv_lines": _line_origin_schema().add("body", "string"),
    # Feature matrices for model training and evaluation.
    "churn_train": MATRIX_SCHEMA,
    "churn_test": MATRIX_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for schema validation."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream."""
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return stream_files(
        spark, table_path(data_dir, "{" + name + "}"), SCHEMAS[name], batch_bytes
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively, in micro-batches of up to ``batch_bytes`` or one oversized file."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(path)
