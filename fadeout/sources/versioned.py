"""Versioned Parquet tables with safe updates: each change is a new directory, and files are immutable.

A version is committed by a marker file, which is written last. An interrupted run leaves an uncommitted
directory that readers ignore. Replaced versions are archived under ``_superseded``, which is hidden
from plain Parquet readers and later listings. Each table assumes a single writer at a time.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from fadeout.runtime import map_concurrently
from fadeout.sources import filesystem

_COMMIT_MARKER = "_FINISHED"
_COMPACTED = "compacted"
_PARTITION_NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789._-")


class VersionedTable:
    """A table whose partitions are each overwritten in full: ``<path>/<column>=<partition>/version=<n>``."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str) -> None:
        self._spark = spark
        self._path = path
        self._column = partition_column

    def parts(self, partitions: Iterable[str] = ("*",)) -> dict[str, int]:
        """Return the latest committed version per partition, listing only ``partitions`` if given."""
        latest_versions = {}
        for name in partitions:
            for marker in filesystem.glob_paths(
                self._spark, f"{self._folder(name, '*')}/{_COMMIT_MARKER}"
            ):
                partition, version = (
                    segment.partition("=")[2] for segment in marker.split("/")[-3:-1]
                )
                latest_versions[partition] = max(
                    int(version), latest_versions.get(partition, 0)
                )
        return latest_versions

    def write(self, partition: str, df: DataFrame, version: int | None = None) -> None:
        """Overwrite a partition. An explicit ``version`` must be greater than its current version."""
        _validate_partition_name(partition)
        staging_dir = filesystem.staging_path(self._path)
        df.write.parquet(staging_dir)
        self._publish(staging_dir, partition, version)

    def write_parts(
        self, partitions: Iterable[str], df: DataFrame, version: int | None = None
    ) -> None:
        """Overwrite several partitions in one job, splitting ``df`` by its partition column."""
        partitions = [_validate_partition_name(partition) for partition in partitions]
        with filesystem.staged(df, self._path, self._column) as staging_dir:
            map_concurrently(
                self._spark,
                lambda partition: self._publish(
                    f"{staging_dir}/{self._column}={partition}", partition, version
                ),
                partitions,
            )

    def read(self, schema: StructType, partitions: Iterable[str] = ("*",)) -> DataFrame:
        """Read all partitions, or the given ones that exist. ``schema`` may include the partition column and ``version``."""
        paths = [
            self._folder(partition, version)
            for partition, version in self.parts(partitions).items()
        ]
        reader = self._spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*paths).select(*schema.names)

    def retire(self, partition: str) -> None:
        """Remove a partition from the table by archiving it under ``_superseded``."""
        filesystem.move(
            self._spark,
            f"{self._path}/{self._column}={partition}",
            self._superseded(partition),
        )

    def is_retired(self, partition: str) -> bool:
        """Return whether the partition has been archived by :meth:`retire`."""
        return filesystem.exists(self._spark, self._superseded(partition))

    def _publish(self, staging_dir: str, partition: str, version: int | None) -> None:
        existing_versions = {
            int(path.rpartition("=")[2])
            for path in filesystem.glob_paths(self._spark, self._folder(partition, "*"))
        }
        version = version or 1 + max(existing_versions, default=0)
        if version in existing_versions:
            self._set_aside(partition, version)
        if filesystem.exists(self._spark, staging_dir):
            filesystem.move(self._spark, staging_dir, self._folder(partition, version))
        filesystem.touch(
            self._spark, f"{self._folder(partition, version)}/{_COMMIT_MARKER}"
        )
        for old_version in sorted(existing_versions - {version}):
            self._set_aside(partition, old_version)

    def _set_aside(self, partition: str, version: int) -> None:
        archive_path = (
            f"{self._superseded(partition)},version={version},{uuid.uuid4().hex[:8]}"
        )
        filesystem.move(self._spark, self._folder(partition, version), archive_path)

    def _folder(self, partition: str, version: int | str) -> str:
        return f"{self._path}/{self._column}={partition}/version={version}"

    def _superseded(self, partition: str) -> str:
        return f"{self._path}/_superseded/{self._column}={partition}"


def _validate_partition_name(name: str) -> str:
    if not name or not _PARTITION_NAME_CHARS.issuperset(name.lower()):
        raise ValueError(f"{name!r} must consist of letters, digits, '.', '_' and '-'")
    return name


class KeyedTable:
    """A merge-on-read table that is upserted by key, one batch at a time.

    An upsert writes only the changed rows, and a read resolves each key to the latest batch that
    contains it. Compaction runs every ``compact_after`` batches to bound read and file listing costs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        compact_after: int = 16,
    ) -> None:
        self._batches = VersionedTable(spark, path, "batch")
        self._keys = list(keys)
        self._stored_schema = StructType(list(schema)).add("version", "long")
        self._compact_after = compact_after

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self._batches.parts()

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has already been applied."""
        return bool(
            self._batches.parts([_validate_partition_name(batch_id)])
        ) or self._batches.is_retired(batch_id)

    def upsert(self, batch_id: str, updates: DataFrame) -> None:
        """Replace all rows for existing keys in ``updates``, and insert the rows for new keys."""
        if batch_id == _COMPACTED:
            raise ValueError(f"the batch name {batch_id!r} is reserved")
        version = 1 + max(self._batches.parts().values(), default=0)
        self._batches.write(batch_id, updates, version)
        if len(self._live_parts()) > self._compact_after:
            self._batches.write(_COMPACTED, self.read(), version + 1)
            # Keep the latest batch, since a stream may replay it.
            for old_batch_id in self._batches.parts().keys() - {_COMPACTED, batch_id}:
                if not self._batches.is_retired(old_batch_id):
                    self._batches.retire(old_batch_id)

    def read(self, for_keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the non-null keys in ``for_keys_of``."""
        active_batches = self._live_parts()
        df = self._batches.read(self._stored_schema, active_batches)
        if for_keys_of is not None:
            df = df.join(for_keys_of.select(*self._keys).distinct(), self._keys, "semi")
        if len(active_batches) > 1:
            version_window = Window.partitionBy(*self._keys).orderBy(desc("version"))
            df = df.withColumn("_age", rank().over(version_window)).filter("_age = 1")
        return df.drop("version", "_age")

    def _live_parts(self) -> list[str]:
        versions = self._batches.parts()
        return [
            batch_id
            for batch_id, version in versions.items()
            if version >= versions.get(_COMPACTED, 0)
        ]
