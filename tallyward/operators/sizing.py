"""Scale shuffle partition counts with table size to keep tasks small.

Spark sizes tasks by compressed bytes. Narrow records compress to a few bytes each, so a task sized
that way would hold millions of them in each of its sorts and hash tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyward.session import get_shuffle_partitions

# Roughly half a million visits or bills.
STORED_BYTES_PER_TASK = 4 << 20
# Upper bound, unless the session is configured with more shuffle partitions.
MAX_PARTITIONS = 20_000
UNKNOWN_SIZE = (1 << 63) - 1


def estimate_partitions(*dfs: DataFrame) -> int | None:
    """Estimate a partition count for the largest source table; return ``None`` if it is small."""
    spark = dfs[0].sparkSession
    target_partitions = math.ceil(
        max(map(_largest_table_bytes, dfs)) / STORED_BYTES_PER_TASK
    )
    if target_partitions <= 1:
        return None
    shuffle_partitions = get_shuffle_partitions(spark)
    min_partitions = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(
        max(target_partitions, min_partitions), max(shuffle_partitions, MAX_PARTITIONS)
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    """Hash-partition rows by keys, which must not be skewed. No-op if ``partitions`` is ``None``.

    Joins, aggregations and windows on these keys reuse the shuffle, and Spark skips it if the rows
    are already partitioned this way.
    """
    return rows.repartition(partitions, *keys) if partitions else rows


def join_repartitioned(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    partitions: int | None,
) -> DataFrame:
    """Join two DataFrames with few rows per key, using the given number of partitions."""
    return repartition_by_keys(left, keys, partitions).join(
        repartition_by_keys(right, keys, partitions), list(keys), how
    )


def _largest_table_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest source table in the query plan.

    Only leaf relations are used, because Spark estimates a join's size as the product of its sides.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf for leaf in map(leaves.apply, range(leaves.size())) if _is_table(leaf)
    )
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables)
    return max((size for size in sizes if size < UNKNOWN_SIZE), default=0)


def _is_table(leaf) -> bool:
    return leaf.nodeName().endswith("Relation")
