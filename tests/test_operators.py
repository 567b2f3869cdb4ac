"""The skew-resistant operators return the same results as their naive implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyward.operators.graph import label_components, page_rank
from tallyward.operators.ordered import (
    BlockedWindow,
    range_blocks,
    rank_by_value,
    through_current_row,
)
from tallyward.operators.overlap import find_overlapping_sets, count_shared_members
from tallyward.operators.relational import join_groups
from tallyward.operators.skew import hot_keys, join_skewed
from tallyward.session import settings
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third are null and the rest unique."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    return spark.range(9000).select(
        row_id, key.alias("key"), (row_id * 37 % 11).alias("value")
    )


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, large, skewed, how, nulls_match):
    lookup = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key int, x string"
    )
    unsalted_join = join_groups if nulls_match else type(skewed).join
    unsalted = unsalted_join(skewed, lookup, ["key"], how)
    salted = join_skewed(
        skewed, lookup, ["key"], how, spread_by="id", nulls_match=nulls_match
    )
    assert_same_rows(salted.collect(), unsalted.collect())


def test_salting_spreads_hot_and_null_keys_across_partitions(spark, large, skewed):
    lookup = spark.range(9000).toDF("key")
    assert max(count_rows_per_partition(skewed.join(lookup, "key", "left"))) > 3000
    salted = join_skewed(skewed, lookup, ["key"], "left", spread_by="id")
    assert max(count_rows_per_partition(salted)) < 1800


def test_only_keys_that_fill_a_partition_are_hot(spark, skewed):
    assert len(hot_keys(skewed.select("key"))) == 2
    assert hot_keys(skewed.select("id")) == []
    assert hot_keys(skewed.select("key").limit(0)) == []


@pytest.mark.parametrize("group", [["key"], []])
def test_range_blocks_match_native_window(large, skewed, group):
    order_by = [F.desc("value"), "id"]
    blocked, window = range_blocks(skewed, group, order_by)
    assert blocked.filter("key = 7").select("_block").distinct().count() > 1

    with_sums = window.running_sum(blocked, F.col("value"), "running", "total")
    actual = window.previous(with_sums, "id", "previous").select(
        "id", "running", "total", "previous"
    )
    native_window = Window.partitionBy(*group)
    expected = skewed.select(
        "id",
        F.sum("value").over(through_current_row(native_window.orderBy(*order_by))),
        F.sum("value").over(native_window),
        F.lag("id").over(native_window.orderBy(*order_by)),
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_previous_matches_lag_with_null_values(skewed):
    actual = BlockedWindow([], "value", ["id"]).previous(skewed, "key", "previous")
    expected = skewed.withColumn(
        "previous", F.lag("key").over(Window.orderBy("value", "id"))
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_rank_by_value_matches_window_ranks(skewed):
    window = Window.orderBy(F.desc("value"))
    expected = skewed.select("*", F.rank().over(window), F.dense_rank().over(window))
    assert_same_rows(
        rank_by_value(skewed, "value", "r", "d").collect(), expected.collect()
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 900) for leaf in range(500, 800)),
        (1000, 1000),
    ]
    nodes = spark.range(1001).toDF("node")
    components = label_components(
        nodes, "node", spark.createDataFrame(edges), "label", "size"
    )

    def get_expected_row(node: int) -> tuple:
        in_star = 500 <= node < 800 or node == 900
        return (
            (node, 0, 200)
            if node < 200
            else (node, 500, 301) if in_star else (node, node, 1)
        )

    assert_same_rows(components.collect(), map(get_expected_row, range(1001)))


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 3), (1, 3, 1), (2, 1, 1), (None, 4, 9)],
        [(1, 2, 1), (2, 3, 1), (3, 1, 1), (3, 2, 5)],
        [(None, 1, 1), (None, 2, 1)],
    ],
    ids=["dead ends", "no dead end", "no edges"],
)
def test_page_rank_matches_reference_power_iteration(spark, edges):
    nodes = {node for edge in edges for node in edge[:2]} - {None}
    weight_in, weight_out = Counter(), Counter()
    valid_edges = [edge for edge in edges if edge[0] is not None]
    for source, target, weight in valid_edges:
        weight_out[source] += weight
        weight_in[target] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_share = sum(
            scores[node] for node in nodes if not weight_out[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target, weight in valid_edges:
            contributions[target] += scores[source] * weight / weight_out[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    actual = page_rank(spark.createDataFrame(edges, "s long, t long, w long"), 7, 0.85)
    expected = [
        (node, weight_in[node], weight_out[node], scores[node]) for node in nodes
    ]
    assert_same_rows(actual.collect(), expected)


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Generate sets whose members range from rare to present in every set."""
    rng = random.Random(0)
    return {
        owner: {member for member in range(60) if rng.random() < 2 / (member + 2)}
        for owner in range(40)
    }


def make_memberships(spark, sets):
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    return spark.createDataFrame(rows, "owner long, member long")


@pytest.mark.parametrize("tile", [1, 4, 100])
def test_shared_members_are_counted_once_for_any_tile_size(spark, sets, tile):
    expected = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    assert_same_rows(
        count_shared_members(make_memberships(spark, sets), tile).collect(), expected
    )


@pytest.mark.parametrize("tile", [1, 4, 100])
def test_pruning_frequent_members_preserves_all_overlapping_pairs(spark, sets, tile):
    min_overlap = {owner: 1 + owner % 5 for owner in sets}
    pairs = combinations(sets, 2)
    expected = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= max(min_overlap[a], min_overlap[b])
    ]
    min_overlap_df = spark.createDataFrame(
        list(min_overlap.items()), "owner long, need long"
    )
    actual = find_overlapping_sets(make_memberships(spark, sets), min_overlap_df, tile)
    assert_same_rows(actual.collect(), expected)
