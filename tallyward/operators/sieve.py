"""Semi joins that use a Bloom filter to avoid shuffling all of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.relational import join_groups
from tallyward.operators.sizing import estimate_partitions
from tallyward.operators.skew import estimated_bytes
from tallyward.session import get_broadcast_threshold

# A Bloom filter slot holds its index and a 64-bit mask.
SLOT_BYTES = 16
# Keys grow to many times their on-disk size when decompressed for a broadcast.
DECOMPRESSION_FACTOR = 16


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, using null-safe equality."""
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    distinct_keys = keys_df.distinct()
    if (
        estimate_partitions(df)
        and SLOT_BYTES
        <= broadcast_threshold
        < estimated_bytes(keys_df) * DECOMPRESSION_FACTOR
    ):
        df = apply_bloom_filter(df, keys_df, broadcast_threshold // SLOT_BYTES)
        distinct_keys = distinct_keys.hint("merge")
    return join_groups(df, distinct_keys, keys_df.columns, "left_semi")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, num_slots: int) -> DataFrame:
    """Return all rows that match a key, plus false positives, which increase with keys per slot.

    Each key sets two bits in the slot it hashes to. Only the slots are broadcast, so the broadcast
    size is bounded regardless of the number of keys.
    """
    # Cast first: equal values hash the same only if their types match.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys_df.columns)
    )

    def get_bit_mask(shift: int) -> Column:
        position = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    slot = F.pmod(key_hash, F.lit(num_slots))
    mask = get_bit_mask(52).bitwiseOR(get_bit_mask(58))
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(mask).alias("_marks")
    )
    might_contain = (slot == F.col("_slot")) & (
        mask.bitwiseAND(F.col("_marks")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
