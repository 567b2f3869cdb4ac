import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import queries
from tallyward.llm.neighbours import PartitionIndex
from tallyward.llm.routing import balanced_partition, build_knn_graph
from tests.llm.support import read_stored_rows
from tests.support import assert_same_rows, collect_rows


def make_vectors_df(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors.withColumns(
        dict.fromkeys(["partition", "score", "query_id", "rank"], F.lit(1))
    )


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return 5 * rng.normal(size=(16, 12))[np.arange(count) % 16] + rng.normal(
        size=(count, 12)
    )


def brute_force(rows, query_stride):
    for query_id, point in rows:
        if query_id % query_stride == 0:
            neighbours = sorted(
                (math.dist(point, v), i) for i, v in rows if i != query_id
            )
            yield from (
                (query_id, rank, i, d) for rank, (d, i) in enumerate(neighbours[:10], 1)
            )


def recall(actual, expected) -> float:
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def test_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1600)
    graph = build_knn_graph(points, 10)
    partition_ids = balanced_partition(points, graph, 7)
    assert np.ptp(np.bincount(partition_ids)) <= 1
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_clustered_vectors_need_few_probes_for_high_recall(spark):
    rows = list(enumerate(make_clustered_vectors(3000).tolist()))
    vectors = make_vectors_df(spark, rows)
    index = PartitionIndex.build(vectors, sample_size=1500)
    assert sum(index.sizes) == len(rows) and index.probes <= len(index.sizes) / 4
    actual = index.search(vectors.filter("vec_id % 20 = 0")).collect()
    assert recall(actual, brute_force(rows, 20)) >= 0.93


def test_exhaustive_search_is_exact_with_small_tiles_and_duplicate_vectors(spark):
    points = make_clustered_vectors(300) + 1e6
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = make_vectors_df(spark, rows)
    index = PartitionIndex.build(vectors, tile_rows=25)
    actual = index.search(vectors.filter("vec_id % 5 = 0"), probes=len(index.sizes))
    assert_same_rows(actual.collect(), brute_force(rows, 5))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 3.0]), (2, [1.0, 3.0]), (3, [1.0, -3.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    assert sorted(collect_rows(PartitionIndex.build(vectors).search(vectors))) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 6.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, 6.0),
    ]


def test_empty_tables(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert PartitionIndex.build(empty_df).search(single_row_df).collect() == []
    index = PartitionIndex.build(single_row_df)
    assert (
        index.search(empty_df).collect() == index.search(single_row_df).collect() == []
    )


def test_job_meets_recall_target_with_exact_scores(spark, clinic):
    rows = read_stored_rows(clinic, "embeddings", "vec_id", "embedding")
    actual = queries.nearest_neighbours(spark, clinic).collect()
    expected = [*brute_force(rows, 100)]
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    vectors_by_id = dict(rows)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors_by_id[query_id], vectors_by_id[vec_id]), rel=1e-12
        )
