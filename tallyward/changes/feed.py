"""Ordering, deduplication and write-ahead logging for change feeds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyward.schema import Table
from tallyward.sources.files import join_path
from tallyward.sources.stored import KeyedTable

DELETE = "delete"


def change_order() -> Column:
    """Return a sort key that orders changes from oldest to newest."""
    return F.struct("changed_at", "change_id")


def is_upsert() -> Column:
    """Return true for non-delete changes and for snapshot rows, whose ``change_type`` is null."""
    return ~F.col("change_type").eqNullSafe(DELETE)


def get_latest_changes(changes: DataFrame, table: Table) -> DataFrame:
    """Return the latest change for each key. Partial aggregation limits skew from hot keys."""
    latest_change = F.max_by(F.struct(changes.columns), change_order())
    return (
        changes.groupBy(table.key).agg(latest_change.alias("newest")).select("newest.*")
    )


class WriteAheadLog:
    """Persists a batch of changes before a job applies it to multiple tables.

    If the job is interrupted between table writes, the next run replays that batch first.
    """

    def __init__(self, spark: SparkSession, base_dir: str, *feeds: Table):
        self.feeds = feeds
        schema = StructType([StructField(feed.name, feed.schema) for feed in feeds])
        self._latest = KeyedTable(spark, join_path(base_dir, "inbox"), schema, keys=[])

    def batches(
        self, changes: Sequence[DataFrame], next_version: int
    ) -> Iterator[tuple]:
        """Yield any unfinished batch, then log and yield the new one.

        Each batch is a tuple of its version followed by one DataFrame per feed. ``next_version``
        must come from the table that the job writes last.
        """
        if self._latest.next_version() > next_version:
            yield next_version, *self._read()
            next_version += 1
        packed_dfs = (
            df.select(F.struct(feed.columns).alias(feed.name))
            for feed, df in zip(self.feeds, changes, strict=True)
        )
        batch_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), packed_dfs
        )
        self._latest.replace(batch_df, next_version)
        yield next_version, *self._read()

    def _read(self) -> list[DataFrame]:
        batch_df = self._latest.read()
        return [
            batch_df.dropna(subset=feed.name).select(f"{feed.name}.*")
            for feed in self.feeds
        ]
