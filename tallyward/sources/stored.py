"""Parquet tables that are updated in place, one batch at a time.

Each batch is written to its own numbered folder and becomes visible only once its commit marker
exists. A job that fails midway therefore leaves the table unchanged, and a replayed batch is
skipped. Concurrent writers are not supported.

Rows are partitioned by month or id range. A batch reads only the partitions containing its keys,
and compacts partitions that have accumulated too many folders. The last two versions stay readable.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.operators.relational import join_groups
from tallyward.operators.sieve import semi_join_keys
from tallyward.operators.sizing import estimate_partitions
from tallyward.session import get_shuffle_partitions
from tallyward.sources.files import (
    PARQUET_COMPRESSION_OPTIONS,
    join_path,
    list_names,
    resolve_hadoop_path,
    read_text,
    write_text,
)
from tallyward.sources.workspace import materialize

log = logging.getLogger(__name__)

COMMIT_MARKER_DIR = "_committed"
PARTITION_COLUMN = "_part"
MAX_PARTITIONS = 1024
MAX_FOLDERS = 16
IDS_PER_RANGE = 1 << 16

# Maps each partition to the folders that contain its rows, oldest first.
PartitionFolders = dict[str, list[str]]


def partition_by_month(date_column: str) -> Column:
    """Return a partitioning expression that groups rows by calendar month."""
    return F.year(date_column) * 12 + F.month(date_column)


def partition_by_id_range(key: str) -> Column:
    """Return a partitioning expression that colocates nearby ids, as most updates hit recent ones."""
    return F.call_function("div", F.col(key), F.lit(IDS_PER_RANGE))


def _get_partition_count(spark: SparkSession) -> int:
    return min(get_shuffle_partitions(spark), MAX_PARTITIONS)


def _compute_partition_id(layout: Column, num_partitions: int) -> Column:
    """Return ``layout`` modulo a fixed partition count, so outliers create no extra files."""
    return F.zeroifnull(F.pmod(layout, F.lit(num_partitions))).cast("int")


def _rebalance_by_partition(df: DataFrame, part: Column) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, part).hint("rebalance", PARTITION_COLUMN)


def _get_affected_partitions(df: DataFrame, part: Column) -> list[int]:
    return [partition_id for (partition_id,) in df.select(part).distinct().collect()]


class StaticTable:
    """A lookup table shared across batches, partitioned and materialized on first use."""

    def __init__(self, df: DataFrame, layout: Column):
        self._rows = df
        self._part = _compute_partition_id(
            layout, _get_partition_count(df.sparkSession)
        )

    def near(self, batch: DataFrame) -> DataFrame:
        """Return the rows in the partitions affected by ``batch``."""
        return self._stored.filter(
            F.col(PARTITION_COLUMN).isin(_get_affected_partitions(batch, self._part))
        ).drop(PARTITION_COLUMN)

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(
            _rebalance_by_partition(self._rows, self._part),
            partition_by=PARTITION_COLUMN,
        )


class AppendTable:
    """An append-only table. The first writer's shuffle partitions determine its partition count."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        layout: Column | None = None,
        max_folders: int = MAX_FOLDERS,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.layout = F.lit(0) if layout is None else layout
        self.max_folders = max_folders
        self._written: set[str] = set()

    def next_version(self) -> int:
        """Return the next batch number, or 0 if the table has no commits."""
        return max(self._versions(), default=-1) + 1

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Commit ``df`` as a batch (the next one by default) and return the stored batch.

        Columns are matched by name. Extra columns are dropped and missing ones are set to null.
        """
        batch = self.next_version() if batch is None else batch
        self._commit(df, batch)
        return self.read_batch(batch)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or only those committed before batch ``before``.

        ``near`` prunes the scan to the partitions affected by that DataFrame.
        """
        return self._combine(self._folders(before, near))

    def read_batch(self, batch: int) -> DataFrame:
        """Read a single batch, which must be one of the last two."""
        name = f"batch-{batch:08d}"
        folders = self._folders(before=batch + 1)
        return self._scan(
            {partition: [name] for partition, names in folders.items() if name in names}
        )

    def superseded(self) -> list[str]:
        """List obsolete folders and commit markers. Each run cleans up only those it wrote."""
        names = [
            name for name in list_names(self.spark, self.folder) if name[-1].isdigit()
        ]
        stored_paths = (
            join_path(self.folder, name, child)
            for name in [*names, COMMIT_MARKER_DIR]
            for child in list_names(self.spark, join_path(self.folder, name))
            if child[-1].isdigit()
        )
        return sorted(set(stored_paths) - self._needed())

    def _combine(self, folders: PartitionFolders) -> DataFrame:
        """Build a table snapshot from the given partition folders."""
        return self._scan(folders)

    def _commit(self, df: DataFrame, batch: int, replace: bool = False) -> None:
        if batch < self.next_version():
            return
        num_partitions, folders = self._state()
        folders = {} if replace else folders
        batch_folder = f"batch-{batch:08d}"
        compacted_folder = f"merged-{batch:08d}"
        affected_partitions = self._write(
            df, batch_folder, num_partitions, is_whole=replace
        )
        if to_compact := [
            partition
            for partition in affected_partitions
            if len(folders.get(partition, ())) >= self.max_folders
        ]:
            existing_df = self._combine(
                {partition: folders.pop(partition) for partition in to_compact}
            )
            folders |= {
                partition: [compacted_folder]
                for partition in self._write(
                    existing_df, compacted_folder, num_partitions
                )
            }
        folders |= {
            partition: [*folders.get(partition, ()), batch_folder]
            for partition in affected_partitions
        }

        self._written.add(self._marker(batch))
        write_text(
            self.spark, self._marker(batch), json.dumps([num_partitions, folders])
        )
        log.info("Committed batch %d of %s", batch, self.folder)
        self._remove_own(self._written - self._needed())

    def _arranged(self, df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        """Add the partition column and distribute a batch or full snapshot across write tasks."""
        return _rebalance_by_partition(df, part)

    def _write(
        self, df: DataFrame, name: str, num_partitions: int, is_whole: bool = False
    ) -> list[str]:
        """Write ``df`` to a folder and return the names of its non-empty partitions."""
        path = join_path(self.folder, name)
        writer = self._arranged(
            df.to(self.schema),
            _compute_partition_id(self.layout, num_partitions),
            is_whole,
        ).write
        writer = writer.options(
            **PARQUET_COMPRESSION_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(path, "overwrite", PARTITION_COLUMN)
        partitions = [
            entry
            for entry in list_names(self.spark, path)
            if entry.startswith(PARTITION_COLUMN)
        ]
        self._written |= {
            path,
            *(join_path(path, partition) for partition in partitions),
        }
        return partitions

    def _remove_own(self, paths: set[str]) -> None:
        for path in paths:
            file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
        self._written -= paths

    def _needed(self) -> set[str]:
        versions = self._versions()[-2:]
        paths = {
            path
            for version in versions
            for path in self._paths(self._folders(version + 1))
        }
        return {
            *map(self._marker, versions),
            *paths,
            *(path.rpartition("/")[0] for path in paths),
        }

    def _versions(self) -> list[int]:
        names = list_names(self.spark, join_path(self.folder, COMMIT_MARKER_DIR))
        return sorted(int(name) for name in names if name.isdigit())

    def _marker(self, batch: int) -> str:
        return join_path(self.folder, COMMIT_MARKER_DIR, str(batch))

    def _state(self, before: int | None = None) -> tuple[int, PartitionFolders]:
        """Load the partition count and folders from the last commit marker prior to ``before``."""
        retained_versions = self._versions()
        versions = [
            version
            for version in retained_versions
            if before is None or version < before
        ]
        if not versions:
            if retained_versions and before:
                raise ValueError(
                    f"{self.folder} no longer has a version before {before}"
                )
            return _get_partition_count(self.spark), {}
        return json.loads(read_text(self.spark, self._marker(versions[-1])))

    def _folders(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> PartitionFolders:
        num_partitions, folders = self._state(before)
        if near is None or len(folders) <= 1:
            return folders
        affected_partitions = {
            f"{PARTITION_COLUMN}={partition_id}"
            for partition_id in _get_affected_partitions(
                near, _compute_partition_id(self.layout, num_partitions)
            )
        }
        return {
            partition: names
            for partition, names in folders.items()
            if partition in affected_partitions
        }

    def _paths(self, folders: PartitionFolders) -> Iterable[str]:
        return (
            join_path(self.folder, name, partition)
            for partition, names in folders.items()
            for name in names
        )

    def _scan(self, folders: PartitionFolders) -> DataFrame:
        if paths := list(self._paths(folders)):
            reader = self.spark.read.schema(self.schema)
            return reader.parquet(*paths, recursiveFileLookup=True)
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    The partitioning expression ``layout`` must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        layout: Column | None = None,
        max_folders: int = MAX_FOLDERS,
    ):
        storage_schema = (
            StructType(list(schema)).add("_deleted", "boolean").add("_version", "long")
        )
        super().__init__(spark, folder, storage_schema, layout, max_folders)
        self.columns, self.keys = schema.names, list(keys)

    def exists(self) -> bool:
        return self.next_version() > 0

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        self.replace(df, version=0)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``. Does nothing if ``version`` is already committed."""
        self._commit(df, version, replace=True)

    def upsert(
        self, df: DataFrame, deleted: Column | bool = False, version: int | None = None
    ) -> None:
        """Insert or update rows, and delete the keys for which ``deleted`` is true.

        ``df`` must have at most one row per key. Does nothing if ``version`` is already committed.
        """
        version = self.next_version() if version is None else version
        metadata_columns = {"_deleted": F.lit(deleted), "_version": F.lit(version)}
        self._commit(df.withColumns(metadata_columns), version)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``keys_of`` filters the result to the keys in that DataFrame, and only their partitions are
        scanned. It may have a subset of the key columns, but must include those used by ``layout``.
        """
        if keys_of is None:
            return self._combine(self._folders(before))
        keys_df = keys_of.select([key for key in self.keys if key in keys_of.columns])
        return self._combine(self._folders(before, near=keys_df), keys_df)

    def updated(self, df: DataFrame, version: int) -> DataFrame:
        """Apply all changes in ``version`` to ``df``, which was read before that version."""
        batch = self.read_batch(version)
        unchanged_df = join_groups(df, batch.select(self.keys), self.keys, "left_anti")
        return unchanged_df.unionByName(self._present(batch))

    def _arranged(self, df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        """Distribute and sort rows for writing.

        Large snapshots are range-partitioned by key to balance tasks even with few table partitions.
        """
        if is_whole and self.keys and (num_partitions := estimate_partitions(df)):
            repartitioned_df = df.withColumn(PARTITION_COLUMN, part).repartitionByRange(
                num_partitions, PARTITION_COLUMN, *self.keys
            )
        else:
            repartitioned_df = _rebalance_by_partition(df, part)
        return repartitioned_df.sortWithinPartitions(PARTITION_COLUMN, *self.keys)

    def _combine(
        self, folders: PartitionFolders, keys_df: DataFrame | None = None
    ) -> DataFrame:
        def scan(folder_slice: slice) -> DataFrame:
            df = self._scan(
                {partition: names[folder_slice] for partition, names in folders.items()}
            )
            return df if keys_df is None else semi_join_keys(df, keys_df)

        df, max_depth = scan(slice(1)), max(map(len, folders.values()), default=0)
        if max_depth > 1:
            changes_df = latest_df = scan(slice(1, None))
            if max_depth > 2:
                version_window = Window.partitionBy(self.keys).orderBy(
                    F.desc("_version")
                )
                ranked_df = changes_df.withColumn(
                    "_age", F.row_number().over(version_window)
                )
                latest_df = ranked_df.filter(F.col("_age") == 1).drop("_age")
            unchanged_df = join_groups(
                df, changes_df.select(self.keys), self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(latest_df)
        return self._present(df)

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("_deleted").eqNullSafe(True)).select(self.columns)
