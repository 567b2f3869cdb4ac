"""Ordered window functions for groups too large for a single task.

Each group is split into consecutive blocks. Each block is processed independently, and only one
row per block is combined across the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.operators.relational import join_groups
from tallyward.session import get_shuffle_partitions
from tallyward.sources.workspace import materialize


def through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def entire_partition(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class BlockedWindow:
    """A window over each ``group``, ordered by the non-null ``block`` column, then ``order``."""

    group: Sequence[str]
    block: str
    order: Sequence[Column | str]

    def running_sum(
        self, df: DataFrame, value: Column, running_col: str, total_col: str
    ) -> DataFrame:
        """Add the running sum and the group total of a non-null value."""
        block_totals = (
            df.groupBy(*self.group, self.block)
            .agg(F.sum(value).alias("_sum"))
            .select(
                *self.group,
                self.block,
                F.sum("_sum")
                .over(before_current_row(self._across_blocks()))
                .alias("_earlier"),
                F.sum("_sum")
                .over(entire_partition(self._across_blocks()))
                .alias(total_col),
            )
        )
        block_running_sum = F.sum(value).over(through_current_row(self._within_block()))
        return (
            join_groups(df, block_totals, [*self.group, self.block])
            .withColumn(running_col, F.zeroifnull("_earlier") + block_running_sum)
            .drop("_earlier")
        )

    def previous(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the previous row's value (``lag``), or null for the first row of a group.

        Only the first row of a block needs a value from another block. These rows share one
        partition (null ``_lane``) of a second window; all other rows stay partitioned by block.
        """
        block_window = self._within_block()
        lagged_df = df.withColumns(
            {
                "_previous": F.lag(value_col).over(block_window),
                "_last": F.last(value_col).over(entire_partition(block_window)),
                "_lane": F.when(
                    F.row_number().over(block_window) > 1, F.col(self.block)
                ),
            }
        )
        prev_block_last = F.lag("_last").over(self._across_blocks("_lane"))
        prev_value = F.when(F.isnull("_lane"), prev_block_last).otherwise(
            F.col("_previous")
        )
        return lagged_df.withColumn(output_col, prev_value).drop(
            "_previous", "_last", "_lane"
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.group, self.block).orderBy(*self.order)

    def _across_blocks(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.group, *extra_partition_cols).orderBy(
            self.block
        )


def range_blocks(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, BlockedWindow]:
    """Split rows into evenly sized blocks when there is no natural block column, such as a date.

    Each block is a range partition. Range boundaries are sampled, so the rows are materialized
    with their block ID to keep the assignment stable across later reads and task retries.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group, *order
    )
    blocked_df = materialize(
        partitioned_df.withColumn("_block", F.spark_partition_id())
    )
    return blocked_df, BlockedWindow(group, "_block", order)


def rank_by_value(
    df: DataFrame, value_col: str, rank_col: str, dense_rank_col: str
) -> DataFrame:
    """Add each row's rank and dense rank by ``value_col``, in descending order.

    Only distinct values are sorted, so the column must have low cardinality; ``df`` may be large.
    """
    desc_window = Window.orderBy(F.desc(value_col))
    ranks = (
        df.groupBy(value_col)
        .count()
        .select(
            value_col,
            (
                F.zeroifnull(F.sum("count").over(before_current_row(desc_window))) + 1
            ).alias(rank_col),
            F.row_number().over(desc_window).alias(dense_rank_col),
        )
    )
    return join_groups(df, ranks, [value_col])
