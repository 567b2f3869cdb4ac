"""Set overlap joins. Sets are represented as a DataFrame of distinct ``(owner, member)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.operators.ordered import through_current_row
from tallyward.operators.relational import join_groups
from tallyward.sources.workspace import materialize

# Target number of a member's owners per tile (hash bucket). Members with more are "frequent".
TILE = 32

PAIR = ["owner_a", "owner_b"]


def count_shared_members(sets: DataFrame, tile_size: int = TILE) -> DataFrame:
    """Count the shared members of each pair ``owner_a < owner_b`` whose sets intersect.

    Each member's owners are hashed into tiles, and each pair of tiles becomes a separate row, so
    no row or task holds all the owners of a frequent member. Identical tile pairs are aggregated
    before they are exploded, so the cost scales with the number of distinct combinations rather
    than the number of members.
    """
    tile_counts = (
        sets.groupBy("member")
        .count()
        .filter(F.col("count") > 1)
        .select("member", F.ceil(F.col("count") / tile_size).alias("tiles"))
    )
    tiled_df = join_groups(sets, tile_counts, ["member"]).select(
        "member",
        "owner",
        F.pmod(F.xxhash64("owner"), "tiles").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
    )
    own_tile = F.col("own")
    other_tile = F.col("other")
    tile_pairs = (
        tiled_df.groupBy(
            "member",
            F.least(own_tile, other_tile).alias("i"),
            F.greatest(own_tile, other_tile).alias("j"),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.when(own_tile <= other_tile, F.col("owner")))
            ).alias("lefts"),
            F.sort_array(
                F.collect_list(F.when(own_tile >= other_tile, F.col("owner")))
            ).alias("rights"),
        )
        .groupBy("lefts", "rights", (F.col("i") == F.col("j")).alias("same_tile"))
        .agg(F.count("*").alias("members"))
    )
    left, right = F.col("left"), F.col("right")
    return (
        tile_pairs.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .filter(~F.col("same_tile") | (left < right))
        .groupBy(
            F.least(left, right).alias("owner_a"),
            F.greatest(left, right).alias("owner_b"),
        )
        .agg(F.sum("members").alias("shared"))
    )


def find_overlapping_sets(
    sets: DataFrame, thresholds: DataFrame, tile_size: int = TILE
) -> DataFrame:
    """Return the pairs ``owner_a < owner_b`` whose overlap meets both owners' thresholds.

    ``thresholds`` has one row per ``owner``, with a positive minimum overlap in ``need``. The
    result is exact, but avoids pairing on frequent members by using the prefix filter of Chaudhuri
    et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006). Each owner defers
    its most frequent members, always fewer than its threshold. Any qualifying pair must then
    intersect in the remaining prefixes, so deferred members are looked up only for those
    candidate pairs.
    """
    frequent_members = materialize(_find_frequent_members(sets, thresholds, tile_size))
    deferred_members = frequent_members.filter("set_aside").select("owner", "member")
    prefixes = sets.join(deferred_members, ["owner", "member"], "left_anti")
    candidates = materialize(
        _prune_candidate_pairs(
            count_shared_members(prefixes, tile_size), thresholds, frequent_members
        )
    )

    meets_threshold = F.col("shared") >= F.col("need")
    recounted_pairs = _add_deferred_member_counts(
        candidates.filter(~meets_threshold), frequent_members
    )
    return candidates.unionByName(recounted_pairs).filter(meets_threshold).select(PAIR)


def _find_frequent_members(
    sets: DataFrame, thresholds: DataFrame, tile_size: int
) -> DataFrame:
    """Return rows of members with over ``tile_size`` owners, flagged ``set_aside`` if deferrable.

    Members with the same frequency are deferred or retained together. The window therefore runs
    over a frequency histogram per owner instead of the owner's potentially very large member set.
    """
    frequencies = sets.groupBy("member").agg(F.count("*").alias("owners"))
    frequent_members = join_groups(
        sets, frequencies.filter(F.col("owners") > tile_size), ["member"]
    )
    frequency_window = through_current_row(
        Window.partitionBy("owner").orderBy(F.desc("owners"))
    )
    deferral_flags = (
        frequent_members.groupBy("owner", "owners")
        .count()
        .join(thresholds, "owner")
        .select(
            "owner",
            "owners",
            (F.sum("count").over(frequency_window) < F.col("need")).alias("set_aside"),
        )
    )
    return join_groups(frequent_members, deferral_flags, ["owner", "owners"]).select(
        "owner", "member", "set_aside"
    )


def _prune_candidate_pairs(
    pairs: DataFrame, thresholds: DataFrame, frequent_members: DataFrame
) -> DataFrame:
    """Keep the pairs that could reach their threshold if all their frequent members were shared.

    The ``lighter`` column holds the owner with fewer frequent members.
    """
    owner_stats = thresholds.join(
        frequent_members.groupBy("owner").count(), "owner", "left"
    ).select("owner", "need", F.zeroifnull("count"))
    for side in "ab":
        side_stats = owner_stats.toDF(f"owner_{side}", f"need_{side}", f"common_{side}")
        pairs = join_groups(pairs, side_stats, [f"owner_{side}"])
    min_overlap = F.greatest("need_a", "need_b")
    a_is_smaller = F.col("common_a") <= F.col("common_b")
    smaller_owner = F.when(a_is_smaller, F.col("owner_a")).otherwise(F.col("owner_b"))
    return pairs.filter(
        F.col("shared") + F.least("common_a", "common_b") >= min_overlap
    ).select(*PAIR, "shared", min_overlap.alias("need"), smaller_owner.alias("lighter"))


def _add_deferred_member_counts(
    pairs: DataFrame, frequent_members: DataFrame
) -> DataFrame:
    """Return the pairs sharing members that either owner deferred, adding the count to ``shared``.

    Only the ``lighter`` owner's members are expanded, so a large set is not replicated per pair.
    """
    larger_owner = F.coalesce(F.nullif("owner_a", "lighter"), "owner_b")
    return (
        pairs.withColumn("heavier", larger_owner)
        .join(frequent_members.toDF("lighter", "member", "by_lighter"), "lighter")
        .join(
            frequent_members.toDF("heavier", "member", "by_heavier"),
            ["heavier", "member"],
        )
        .filter(F.col("by_lighter") | F.col("by_heavier"))
        .groupBy(pairs.columns)
        .count()
        .withColumn("shared", F.col("shared") + F.col("count"))
        .drop("count")
    )
