"""Crash-safe Parquet tables that support read-modify-write updates."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, xxhash64
from pyspark.sql.types import StructType

from feverline.primitives.joins import lookup_join
from feverline.sources import files
from feverline.sources.scratch import checkpoint
from feverline.sources.tables import write_parquet

_CREATED_MARKER = "_CREATED"
_COMPLETE_MARKER = "_COMPLETE"
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored as plain Parquet in `<path>/current`.

    Overwrites are not atomic, so a failure mid-write could lose data. Each update is therefore
    written in full to `<path>/staged` first. The next access publishes any fully staged but
    unpublished update and ignores partially staged ones. The initial write skips staging because
    there is no existing data to lose.

    With `partition_by`, an update overwrites only the partitions it has rows for. The partition
    column must be non-null and have low cardinality, such as months or hash buckets.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str | None = None

    @property
    def current_path(self) -> str:
        """The directory of published data for downstream readers."""
        return f"{self.path}/current"

    def exists(self) -> bool:
        """Recover any interrupted update and return whether the table has been created."""
        self._finish_interrupted_update()
        return files.exists(self.spark, f"{self.path}/{_CREATED_MARKER}")

    def read(self) -> DataFrame:
        """Return the current rows, valid until the next update. A new table is empty."""
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        if not self.exists():
            return empty_df
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.current_path)
            .select(*empty_df.columns)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned."""
        if not self.exists():
            write_parquet(self._gathered(df), self.current_path, self._partitions)
            files.touch(self.spark, f"{self.path}/{_CREATED_MARKER}")
            return

        staging_path = f"{self.path}/staged/{uuid.uuid4().hex}"
        write_parquet(df, staging_path)
        files.touch(self.spark, f"{staging_path}/{_COMPLETE_MARKER}")
        self._publish(staging_path)
        # Delete the marker first so a partially deleted directory is never treated as fully staged.
        for cleanup_path in (f"{staging_path}/{_COMPLETE_MARKER}", staging_path):
            file_system, hadoop_path = files.get_fs_and_path(self.spark, cleanup_path)
            file_system.delete(hadoop_path, True)

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by `keys`, which must determine each row's partition."""
        updates = checkpoint(updates)
        if not self.exists():
            self.replace(updates)
            return
        existing = self.read()
        for column in self._partitions:
            affected_partitions = updates.agg(collect_set(column)).first()[0]
            existing = existing.filter(col(column).isin(affected_partitions))
        self.replace(_upsert_rows(existing, updates, keys))

    @property
    def _partitions(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition to avoid small files, splitting large partitions."""
        if not self.partition_by:
            return df
        # A rebalance hint would also work, but it is ignored in stateful streaming queries.
        return df.repartitionByRange(self.partition_by, xxhash64(*df.columns))

    def _publish(self, staging_path: str) -> None:
        (
            self._gathered(self.spark.read.schema(self.schema).parquet(staging_path))
            .write.mode("overwrite")
            .option(
                "partitionOverwriteMode", "dynamic" if self.partition_by else "static"
            )
            .partitionBy(*self._partitions)
            .parquet(self.current_path)
        )
        files.touch(self.spark, f"{staging_path}/{_PUBLISHED_MARKER}")

    def _finish_interrupted_update(self) -> None:
        for name in files.list_directory(self.spark, f"{self.path}/staged"):
            staging_path = f"{self.path}/staged/{name}"
            is_complete = files.exists(self.spark, f"{staging_path}/{_COMPLETE_MARKER}")
            if is_complete and not files.exists(
                self.spark, f"{staging_path}/{_PUBLISHED_MARKER}"
            ):
                self._publish(staging_path)


class MergeOnReadTable:
    """A large table that stores changed rows separately to reduce write amplification.

    Use it when the keys do not align with any partitioning scheme. Rows in `<path>/patches`
    override rows in `<path>/base` with the same key. They are compacted into the base only when
    the ratio of patch rows to base rows exceeds `compact_at`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_at: float = 0.1,
    ) -> None:
        self._base = StoredTable(spark, f"{path}/base", schema)
        self._patches = StoredTable(spark, f"{path}/patches", schema)
        self._keys, self._compact_at = keys, compact_at

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._base.exists()

    def read(self) -> DataFrame:
        """Return the current row for each key, valid until the next update."""
        return _upsert_rows(self._base.read(), self._patches.read(), self._keys)

    def upsert(self, updates: DataFrame) -> None:
        """Insert or replace rows by key. The first upsert creates the base table."""
        if not self.exists():
            self._base.replace(updates)
            return
        self._patches.upsert(updates, self._keys)
        if self._patches.read().count() > self._compact_at * self._base.read().count():
            # A failure between these steps is safe: leftover patches equal their base rows.
            self._base.replace(self.read())
            self._patches.replace(self._patches.read().limit(0))


def _upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup_join(existing, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )
