"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fadeout.runtime import map_concurrently, resolve_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if an output path already exists or is given more than once."""
    if len({path.rstrip("/") for path in paths}) < len(paths):
        raise ValueError(f"each output needs its own path: {', '.join(paths)}")
    existing = [path for path in paths if exists(spark, path)]
    if existing:
        raise FileExistsError(f"output already exists: {', '.join(existing)}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories. Fails if the file exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating the target's parent directories as needed."""
    (fs, source_path), (_, target_path) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def staging_path(table_path: str) -> str:
    """Return a unique staging path inside the table directory that readers ignore."""
    return f"{table_path}/_staging-{uuid.uuid4().hex}"


@contextmanager
def staged(frame: DataFrame, table_path: str, partition_column: str) -> Iterator[str]:
    """Write a DataFrame to a unique staging directory, yield its path, and delete it on success."""
    staging_dir = staging_path(table_path)
    frame.write.partitionBy(partition_column).parquet(staging_dir)
    yield staging_dir
    fs, hadoop_path = resolve_path(frame.sparkSession, staging_dir)
    fs.delete(hadoop_path, True)


def add_partitioned(frame: DataFrame, path: str, partition_column: str) -> None:
    """Append rows to a partitioned Parquet table by moving in fully written files.

    Spark's append mode shares one ``_temporary`` directory between runs, so a retry would also commit
    the completed tasks of a killed run. Each run uses its own staging directory to avoid this.
    """
    spark = frame.sparkSession
    with staged(frame, path, partition_column) as staging_dir:
        files = glob_paths(spark, f"{staging_dir}/*/*.parquet")
        map_concurrently(
            spark,
            lambda file: move(spark, file, "/".join([path, *file.split("/")[-2:]])),
            files,
        )
