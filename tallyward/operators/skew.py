"""Salted joins for large tables whose foreign keys may be heavily skewed.

Adaptive query execution (AQE) also handles skew, but it relies on compressed sizes, which
understate the number of rows sharing a key, and with thousands of partitions it sees only average
sizes. Joins of full raw tables are too large to rely on AQE, so they detect skew by row count.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.relational import join_groups
from tallyward.operators.sizing import (
    join_repartitioned,
    estimate_partitions,
    repartition_by_keys,
)
from tallyward.session import get_broadcast_threshold, get_shuffle_partitions

log = logging.getLogger(__name__)

# Bytes of stored key data to sample, regardless of table size: a few hundred rows per partition.
SAMPLE_BYTES_PER_PARTITION = 2048
SALTS_PER_PARTITION = 4

Step = Callable[[DataFrame], DataFrame]

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
    nulls_match: bool = False,
    sized: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys to reduce skew.

    Supports inner, left, semi and anti joins. If either side is within Spark's broadcast
    threshold, this is a regular join. Otherwise the join keys are sampled eagerly. Rows with a hot
    key are salted by their ``spread_by`` column, and only the lookup rows for those keys are
    replicated for each salt value.

    ``sample_from`` is a DataFrame with the same keys as ``df`` that is cheaper to read. Hot keys
    are cached per DataFrame and key columns, so repeated joins sample only once. If ``sized`` is
    set, the partition count is estimated from the table sizes, unless ``nulls_match`` is also set.
    """
    source_df = df if sample_from is None else sample_from
    keys_df = source_df.select(*keys)
    threshold = get_broadcast_threshold(df.sparkSession)
    is_shuffled = (
        estimated_bytes(source_df) > threshold
        and estimated_bytes(lookup_df) > threshold
    )
    if is_shuffled and (hot_hashes := _get_cached_hot_keys(source_df, keys)):
        num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        log.info(
            "Spreading %d hot values of %s over %d salts",
            len(hot_hashes),
            ", ".join(keys),
            num_salts,
        )
        # Cast the keys first: equal values hash identically only if their types match.
        key_hash = F.xxhash64(
            *(F.col(key.name).try_cast(key.dataType) for key in keys_df.schema)
        )
        salts_per_key = F.when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
        df = df.withColumn("_salt", F.pmod(F.hash(spread_by), salts_per_key))
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        )
        keys = [*keys, "_salt"]
    if nulls_match:
        return join_groups(df, lookup_df, keys, how).drop("_salt")
    partitions = estimate_partitions(df, lookup_df) if sized and is_shuffled else None
    return join_repartitioned(df, lookup_df, keys, how, partitions).drop("_salt")


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Step,
    *,
    sample_from: DataFrame | None = None,
    partitions: int | None = None,
    if_gathered: Step | None = None,
) -> DataFrame:
    """Apply a transform that processes each key independently, keeping partition sizes bounded.

    Large tables are first repartitioned by key; by default, the partition count is estimated from
    the table size. Rows with hot keys are transformed separately so that partial aggregation
    reduces them before the shuffle. See ``join_skewed`` for ``sample_from``.

    ``if_gathered`` is a cheaper equivalent of ``transform`` for rows already partitioned by key.
    """
    source_df = df if sample_from is None else sample_from
    partitions = partitions or estimate_partitions(source_df)
    if not partitions:
        return transform(df)

    def repartition_and_transform(non_skewed_df: DataFrame) -> DataFrame:
        return (if_gathered or transform)(
            repartition_by_keys(non_skewed_df, keys, partitions)
        )

    if not (hot_hashes := _get_cached_hot_keys(source_df, keys)):
        return repartition_and_transform(df)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return repartition_and_transform(df.filter(~is_hot)).unionByName(
        transform(df.filter(is_hot))
    )


def _get_cached_hot_keys(source_df: DataFrame, keys: Sequence[str]) -> list[int]:
    cache = _hot_key_cache.setdefault(source_df, {})
    if tuple(keys) not in cache:
        cache[tuple(keys)] = hot_keys(source_df.select(*keys))
    return cache[tuple(keys)]


def hot_keys(keys: DataFrame) -> list[int]:
    """Return the hashes of keys frequent enough to fill more than one shuffle partition.

    There are fewer hot keys than partitions. A poor sample affects performance, not correctness.
    """
    partitions = get_shuffle_partitions(keys.sparkSession)
    fraction = min(
        1.0, SAMPLE_BYTES_PER_PARTITION * partitions / max(estimated_bytes(keys), 1)
    )
    hashes_df = keys.sample(fraction, seed=0).select(
        F.xxhash64(*keys.columns).alias("hash")
    )
    counts = dict(
        hashes_df.rollup("hash").count().orderBy(F.desc("count")).head(partitions + 1)
    )
    sample_size = counts.pop(None, 0)
    return sorted(
        key for key, count in counts.items() if count * partitions > sample_size
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions, as in ``explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
