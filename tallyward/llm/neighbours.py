"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

Each vector is stored in the partition predicted by a ``Router``. A query probes several of its
most probable partitions, and the candidates are reranked by exact distance.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.batches import to_list_array, lengths_to_offsets, slice_batches
from tallyward.llm.learning import lot
from tallyward.llm.routing import Router
from tallyward.sources.workspace import materialize

log = logging.getLogger(__name__)

SAMPLE_PER_PARTITION = 32
TRIAL_QUERIES = 200
# Approximate limit on the vectors and the queries compared per tile, regardless of partition size.
TILE_ROWS = 4096
QUERIES_PER_PRODUCT = 256

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
NEIGHBOUR_FIELDS = {
    "query_id": "int64",
    "vec_id": "int64",
    "score": "float64",
    "partition": "int64",
}


@dataclass(frozen=True)
class PartitionIndex:
    """A nearest neighbour index over a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows are skipped, both when indexing and querying, if the id is null or the vector is null, all
    zeros, not of the most common dimension, or has a null or non-finite component. Duplicate ids
    are deduplicated by minimum distance. Other columns are ignored. An empty index returns no rows.
    """

    rows: DataFrame
    dimensions: int = 0
    router: Router | None = None
    sizes: tuple[int, ...] = ()
    probes: int = 1
    measured_recall: float = 1.0
    tile_rows: int = TILE_ROWS

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = 10_000,
        target_recall: float = 0.97,
        k: int = 10,
        tile_rows: int = TILE_ROWS,
    ) -> PartitionIndex:
        """Train the router on at most ``sample_size`` vectors and index all valid vectors.

        Up to ``TRIAL_QUERIES`` sampled vectors are held out and searched by brute force. ``probes``
        is set to the fewest partitions per query that reach ``target_recall`` at ``k`` on that set.
        """
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        if most_common is None:
            return cls(_filter_valid_vectors(vectors))
        dimensions, count = most_common
        valid_df = _filter_valid_vectors(vectors, dimensions)
        sampled_df = valid_df.filter(lot("vec_id") < 1.2 * sample_size / count)
        sample = (
            sampled_df.orderBy(lot("vec_id"), "embedding").limit(sample_size).toArrow()
        )
        sample = sample if len(sample) else valid_df.limit(1).toArrow()
        num_held_out = min(TRIAL_QUERIES, len(sample) // 4)
        train_vectors = _to_matrix(sample["embedding"][num_held_out:].combine_chunks())

        partitions = max(
            1, min(math.isqrt(count), len(train_vectors) // SAMPLE_PER_PARTITION)
        )
        router = Router(train_vectors, partitions)

        def assign_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(router.home(_to_matrix(embeddings)))

        rows = materialize(
            valid_df.withColumn(
                "partition", F.arrow_udf(assign_partition, "long")("embedding")
            )
        )
        counts = dict(rows.groupBy("partition").count().collect())
        sizes = tuple(counts.get(partition, 0) for partition in range(partitions))
        index = cls(
            rows, dimensions, router, sizes, probes=partitions, tile_rows=tile_rows
        )
        return (
            index._calibrated(sample[:num_held_out], k, target_recall)
            if partitions > 1
            else index
        )

    def search(
        self, queries: DataFrame, k: int = 10, probes: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the double-precision distance, with ties broken by the smaller id. A query's
        own id is excluded. Extra partitions are probed if the first ones contain too few vectors.
        """
        if self.router is None:
            return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
        return self._search(queries, k, probes or self.probes).drop("partition")

    def _calibrated(
        self, held_out: pa.Table, k: int, target_recall: float
    ) -> PartitionIndex:
        queries = self.rows.sparkSession.createDataFrame(held_out)
        ground_truth = (
            self._search(queries, k, len(self.sizes))
            .select("query_id", "partition")
            .collect()
        )
        if not ground_truth:
            return self
        ranks = np.argsort(
            self.router.ranking(_to_matrix(held_out["embedding"].combine_chunks()))
        )
        ranks_by_query = dict(zip(held_out["vec_id"].to_pylist(), ranks))
        required_probes = np.array(
            [ranks_by_query[query][partition] + 1 for query, partition in ground_truth]
        )
        probes = int(np.quantile(required_probes, target_recall, method="higher"))
        recall = float((required_probes <= probes).mean())
        log.info(
            "Probing %d of %d partitions, recall %.3f", probes, len(self.sizes), recall
        )
        return replace(self, probes=probes, measured_recall=recall)

    def _search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        queries = _filter_valid_vectors(queries, self.dimensions)
        schema = queries.withColumn(
            "partitions", F.lit(None).cast("array<long>")
        ).schema
        route = partial(_route_queries, self.router, np.array(self.sizes), probes, k)
        routed = materialize(queries.mapInArrow(route, schema)).select(
            "vec_id", "embedding", F.explode("partitions").alias("partition")
        )
        query_counts = dict(routed.groupBy("partition").count().collect())

        def count_strips(row_counts: list[int]) -> Column:
            strip_counts = [
                max(1, math.ceil(count / self.tile_rows)) for count in row_counts
            ]
            return F.lit(strip_counts)[F.col("partition").cast("int")]

        # Hash each partition's vectors and queries into buckets (strips). Each pair of a vector
        # strip and a query strip forms a tile.
        vector_strips = count_strips(self.sizes)
        query_strips = count_strips(
            [query_counts.get(partition, 0) for partition in range(len(self.sizes))]
        )
        tiled_queries = _assign_tiles(
            routed, ("query_strip", query_strips), ("vector_strip", vector_strips)
        )
        tiled_vectors = _assign_tiles(
            self.rows, ("vector_strip", vector_strips), ("query_strip", query_strips)
        )
        tile_keys = ["partition", "vector_strip", "query_strip"]
        candidates = (
            tiled_queries.groupBy(*tile_keys)
            .cogroup(
                tiled_vectors.filter(F.col("partition").isin(*query_counts)).groupBy(
                    *tile_keys
                )
            )
            .applyInArrow(
                partial(_rerank, k),
                "query_id long, vec_id long, score double, partition long",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(
                F.min("score").alias("score"),
                F.min_by("partition", "score").alias("partition"),
            )
            .select("query_id", rank.alias("rank"), "vec_id", "score", "partition")
            .filter(F.col("rank") <= k)
        )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id") & is_finite & is_nonzero
    )
    return (
        valid_df.filter(F.size("embedding") == dimensions) if dimensions else valid_df
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)


def _assign_tiles(
    df: DataFrame, salt: tuple[str, Column], replica: tuple[str, Column]
) -> DataFrame:
    """Salt each row by its id hash and replicate it for every strip of the other cogroup side."""
    (salt_col, num_salts), (replica_col, num_replicas) = salt, replica
    return df.withColumn(salt_col, F.pmod(F.hash("vec_id"), num_salts)).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )


def _route_queries(
    router: Router,
    sizes: np.ndarray,
    probes: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, QUERIES_PER_PRODUCT):
        ranking = router.ranking(_to_matrix(batch["embedding"]))
        preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        is_probed = ((np.arange(len(sizes)) < probes) | (preceding_rows <= k)) & (
            sizes[ranking] > 0
        )
        probed = to_list_array(
            lengths_to_offsets(is_probed.sum(axis=1)), ranking[is_probed]
        )
        yield batch.append_column("partitions", probed)


def _rerank(k: int, queries: pa.Table, stored: pa.Table) -> pa.Table:
    """Find each query's ``k`` nearest ids within a tile by exact distance."""
    results = {name: [np.empty(0, dtype)] for name, dtype in NEIGHBOUR_FIELDS.items()}
    if len(queries) and len(stored):
        ids = stored["vec_id"].to_numpy()
        vectors = _to_matrix(stored["embedding"].combine_chunks())
        partitions = stored["partition"].to_numpy()
        query_vectors = _to_matrix(queries["embedding"].combine_chunks())
        # Over-fetch to allow for the query's self-match and for duplicate ids.
        num_candidates = k + 1 + len(ids) - len(np.unique(ids))
        candidates = _select_candidates(
            query_vectors, vectors, min(num_candidates, len(ids))
        )
        for query_id, query, indices in zip(
            queries["vec_id"].to_numpy(), query_vectors, candidates
        ):
            indices = indices[ids[indices] != query_id]
            scores = np.sqrt(np.square(vectors[indices] - query).sum(axis=1))
            nearest = np.lexsort((ids[indices], scores))[: num_candidates - 1]
            results["query_id"].append(np.full(len(nearest), query_id))
            results["vec_id"].append(ids[indices[nearest]])
            results["score"].append(scores[nearest])
            results["partition"].append(partitions[indices[nearest]])
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top-``k`` candidate indices, allowing for matrix product rounding error."""
    sq_norms = np.square(vectors).sum(axis=1)
    tolerance = 4 * (vectors.shape[1] + 2) * np.finfo(float).eps
    for start in range(0, len(queries), QUERIES_PER_PRODUCT):
        batch = queries[start : start + QUERIES_PER_PRODUCT]
        sq_norm_sums = np.square(batch).sum(axis=1, keepdims=True) + sq_norms
        sq_distances = sq_norm_sums - 2 * batch @ vectors.T
        error = tolerance * sq_norm_sums
        threshold = np.partition(sq_distances + error, k - 1, axis=1)[:, k - 1 : k]
        yield from map(np.flatnonzero, ~(sq_distances - error > threshold))
