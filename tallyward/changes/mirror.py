"""Persisted replicas of raw tables, kept in sync through their change feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.changes.feed import change_order, get_latest_changes, is_upsert
from tallyward.schema import CHANGE_FIELDS, Table
from tallyward.sources.files import join_path
from tallyward.sources.stored import KeyedTable, partition_by_id_range
from tallyward.sources.tables import run_concurrently


class ReplicaTable:
    """A replica that tracks the last change applied to each row and keeps deletes as tombstones.

    This prevents a late-arriving change from overwriting a newer one or restoring a deleted row.
    """

    def __init__(self, spark: SparkSession, base_dir: str, table: Table):
        self.table = table
        schema = Table(table.name, table.fields + CHANGE_FIELDS).schema
        self._stored = KeyedTable(
            spark,
            join_path(base_dir, table.name),
            schema,
            [table.key],
            partition_by_id_range(table.key),
        )

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the replica from the snapshot, unless it already exists."""
        self._stored.create(snapshot)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply inserts, updates and deletes, writing only the affected rows.

        The snapshot is version 0. A merge is skipped if its ``version`` was already written.
        """
        key = self.table.key
        applied_changes = (
            self._stored.read(keys_of=changes)
            .filter(F.isnotnull("change_id"))
            .select(key, change_order().alias("applied"))
        )
        newer_changes = (
            get_latest_changes(changes, self.table)
            .join(applied_changes, key, "left")
            .filter(F.isnull("applied") | (change_order() > F.col("applied")))
        )
        self._stored.upsert(newer_changes, version=version)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read non-deleted rows, optionally before a version or only for keys in ``keys_of``."""
        return (
            self._stored.read(before, keys_of)
            .filter(is_upsert())
            .select(self.table.columns)
        )


class IndexedReplicaTable(ReplicaTable):
    """A replica with a secondary index: a copy partitioned for lookups by other columns."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        table: Table,
        index_cols: Sequence[str],
        partition_expr: Column,
    ):
        super().__init__(spark, base_dir, table)
        self.by = list(index_cols)
        index_path = join_path(base_dir, f"{table.name}_index")
        self._index = KeyedTable(
            spark, index_path, table.schema, [*index_cols, table.key], partition_expr
        )

    def start_from(self, snapshot: DataFrame) -> None:
        initial_data = {
            self._stored: snapshot,
            self._index: snapshot.dropna(subset=self.by),
        }
        run_concurrently(
            snapshot.sparkSession,
            lambda table: table.create(initial_data[table]),
            initial_data,
        )

    def merge(self, changes: DataFrame, version: int) -> None:
        super().merge(changes, version)
        batch_df = self._stored.read_batch(version)
        upserts = batch_df.filter(is_upsert()).select(self.table.columns)
        stale_entries = self.read(version, keys_of=batch_df).join(
            upserts, self._index.keys, "left_anti"
        )
        index_changes = upserts.unionByName(
            stale_entries.withColumn("gone", F.lit(True)), allowMissingColumns=True
        )
        self._index.upsert(index_changes.dropna(subset=self.by), F.col("gone"), version)

    def touched(self, version: int) -> DataFrame:
        """Return the index keys of the rows inserted, updated or deleted in ``version``."""
        return self._index.read_batch(version).select(self.by)

    def find(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up rows by the indexed columns. Null keys never match."""
        return self._index.read(before, keys_of=lookup_keys.select(self.by))

    def updated(self, previous_rows: DataFrame, version: int) -> DataFrame:
        """Apply ``version`` to rows looked up before it, and include all rows that it indexed."""
        return self._index.updated(previous_rows, version)
