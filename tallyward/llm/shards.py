"""Sharded sum-by-key and lookups for tables with roughly one entry per corpus token.

Stored as a Spark row, an entry is several times larger than its source text. Tasks therefore
pre-aggregate their entries by key and shuffle them as one compressed chunk per shard. Shards are
hash-partitioned on the full key and receive each key once per sender, which avoids hot keys.

Keys are matrices of 64-bit integers and values are matrices of doubles, with one column per entry.
Composite keys must be non-negative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import mix, lengths_to_offsets, group_start_mask

ENTRIES_SCHEMA = "part long, keys binary, values binary"
MESSAGE_SCHEMA = "table long, shard long, part long, chunk binary"

Part = dict[str, object]


@dataclass(frozen=True)
class ShardedTable:
    """A key-value table with one row per shard: its id (``part``), sorted ``keys``, ``values``."""

    rows: DataFrame
    shards: int
    values_per_key: int = 1


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix of 64-bit numbers, byte-shuffling first because most bytes are zero."""
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(*matrix.shape, 8)
        .swapaxes(1, 2)
    )
    return bytes([len(matrix)]) + zstandard.compress(
        np.ascontiguousarray(planes).ravel(), 1
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], 8, -1
    )
    matrix = np.zeros((len(planes), planes.shape[2], 8), np.uint8)
    for row, byte in zip(*np.nonzero(planes.any(axis=2))):
        matrix[row, :, byte] = planes[row, byte]
    return matrix.view(dtype)[:, :, 0]


def map_parts(
    parts: DataFrame, func: Callable[[Part], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of a DataFrame of text blocks or shards."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(batch.slice(row, 1).to_pylist()[0]).to_batches()

    return parts.mapInArrow(map_batches, schema)


def build_shard_row(part: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    return pa.table({"part": [part], "keys": [pack(keys)], "values": [pack(values)]})


def combine_and_partition(
    keys: np.ndarray, values: np.ndarray, shards: int
) -> pa.Table:
    """Sum values by key on the map side and split them into shard chunks for ``reduce_shards``."""
    keys, values = _sum_by_key(keys, values)
    shard_ids, index_groups = _group_by_shard(keys, shards)
    return pa.table(
        {
            "part": shard_ids,
            "keys": [pack(keys[:, indices]) for indices in index_groups],
            "values": [pack(values[:, indices]) for indices in index_groups],
        }
    )


def reduce_shards(
    chunks: DataFrame, finalize: Callable[[int, np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """Sum chunks by key into one row per shard, optionally applying ``finalize(shard, sums)``."""

    def merge_chunks(group: pa.Table) -> pa.Table:
        shard = group["part"][0].as_py()
        keys = np.hstack([unpack(chunk.as_py()) for chunk in group["keys"]])
        values = np.hstack([unpack(chunk.as_py(), float) for chunk in group["values"]])
        keys, sums = _sum_by_key(keys, values)
        return build_shard_row(shard, keys, finalize(shard, sums) if finalize else sums)

    return chunks.groupBy("part").applyInArrow(merge_chunks, ENTRIES_SCHEMA)


def lookup_and_apply(
    parts: DataFrame,
    tables: Sequence[ShardedTable],
    get_keys: Callable[[Part], Sequence[np.ndarray]],
    func: Callable[[Part, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each part's keys in every table and call ``func(part, values)``.

    Missing keys default to zero. ``parts`` is read twice, so it must be materialized, and each row
    must have a unique ``part`` id.
    """
    shards = [t.shards for t in tables]
    widths = [t.values_per_key for t in tables]

    def build_requests(part: Part) -> pa.Table:
        requests = []
        for table, keys in enumerate(get_keys(part)):
            unique_keys, _ = _factorize_keys(keys)
            for shard, indices in zip(*_group_by_shard(unique_keys, shards[table])):
                address = {"table": table, "shard": shard, "part": part["part"]}
                requests.append({**address, "chunk": pack(unique_keys[:, indices])})
        return pa.Table.from_pylist(requests)

    def apply_responses(part_rows: pa.Table, responses: pa.Table) -> pa.Table:
        [part], table_values = part_rows.to_pylist(), []
        chunks = {
            (row["table"], row["shard"]): row["chunk"] for row in responses.to_pylist()
        }
        for table, keys in enumerate(get_keys(part)):
            # Responses preserve the request's key order, so keys need not be shuffled back.
            unique_keys, inverse = _factorize_keys(keys)
            values = np.empty((widths[table], unique_keys.shape[1]))
            for shard, indices in zip(*_group_by_shard(unique_keys, shards[table])):
                values[:, indices] = unpack(chunks[table, shard], float)
            table_values.append(values.take(inverse, axis=1))
        return func(part, table_values)

    shard_rows = reduce(
        DataFrame.union,
        (
            t.rows.withColumn("table", F.lit(i).cast("long"))
            for i, t in enumerate(tables)
        ),
    )
    responses = (
        map_parts(parts, build_requests, MESSAGE_SCHEMA)
        .groupBy("table", "shard")
        .cogroup(
            shard_rows.withColumnRenamed("part", "shard").groupBy("table", "shard")
        )
        .applyInArrow(partial(_lookup_in_shard, widths), MESSAGE_SCHEMA)
    )
    return (
        parts.groupBy("part")
        .cogroup(responses.groupBy("part"))
        .applyInArrow(apply_responses, schema)
    )


def _lookup_in_shard(
    widths: Sequence[int], questions: pa.Table, shard: pa.Table
) -> pa.Table:
    if not len(questions):
        return questions
    request_keys = [unpack(chunk.as_py()) for chunk in questions["chunk"]]
    offsets = lengths_to_offsets([keys.shape[1] for keys in request_keys])
    if len(shard):
        codes = _encode_keys(
            np.hstack([*request_keys, unpack(shard["keys"][0].as_py())])
        )
        request_codes = codes[: offsets[-1]]
        shard_codes = codes[offsets[-1] :]
        indices = np.minimum(
            np.searchsorted(shard_codes, request_codes), len(shard_codes) - 1
        )
        values = unpack(shard["values"][0].as_py(), float).take(indices, axis=1)
        values[:, shard_codes[indices] != request_codes] = 0
    else:
        values = np.zeros((widths[questions["table"][0].as_py()], offsets[-1]))
    responses = [pack(chunk) for chunk in np.split(values, offsets[1:-1], axis=1)]
    return questions.drop_columns("chunk").append_column("chunk", pa.array(responses))


def _encode_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each key as a single integer, preserving sort order."""
    codes = keys[0]
    for row in keys[1:]:
        if (int(codes.max()) + 1) * (int(row.max()) + 1) >= 1 << 63:
            codes, row = (
                np.unique_inverse(array).inverse_indices for array in (codes, row)
            )
        codes = codes * (row.max() + 1) + row
    return codes


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices that reconstruct the input."""
    codes, inverse = np.unique_inverse(_encode_keys(keys))
    unique_idx = np.empty(len(codes), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return keys.take(unique_idx, axis=1), inverse


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = _factorize_keys(keys)
    return unique_keys, np.stack([np.bincount(inverse, row) for row in values])


def _group_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[list[int], list[np.ndarray]]:
    """Hash-partition keys. Return the non-empty shard ids and their key indices in input order."""
    hashes = reduce(mix, keys.view(np.uint64), np.zeros(keys.shape[1], np.uint64))
    shard_ids = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    group_starts = np.flatnonzero(group_start_mask(shard_ids[order]))
    return shard_ids[order[group_starts]].tolist(), np.split(order, group_starts[1:])
