"""Near-duplicate detection using SimHash fingerprints.

Each fingerprint is split into segments, and the per-segment popcounts map it to a cell in an
integer grid. Flipping a bit moves it one step along one axis, so the Manhattan distance between
two cells is a lower bound on the Hamming distance between their fingerprints. The range join
expands each side by half the maximum distance: two cells are in range if and only if their
neighbourhoods overlap. The exact Hamming distance is computed only for these candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.batches import list_offsets, owners, slice_batches
from tallyward.llm.corpus import KEY
from tallyward.operators.graph import label_components
from tallyward.operators.skew import join_skewed
from tallyward.sources.workspace import materialize

BITS = 64
# Two-bit segments give 32 axes, where two unrelated fingerprints fall within distance 2 with
# probability ~1e-11 (vs. 3e-7 on 16 axes). This keeps candidates few for billions of documents.
SEGMENT_BITS = 2
TEXTS_PER_BATCH = 256


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints that differ in at most ``max_distance`` bits share an edge, and ``component_id``
    is the minimum id in the connected component. Fingerprints are deduplicated before the search,
    so large groups of exact duplicates do not slow it down. Each fingerprint is replicated to
    about 50 cells for distances up to 2, and about 1,200 for distances 3 and 4.

    Null, empty and blank texts get fingerprint zero and are matched normally. Duplicate rows get
    the same result. Rows with a null id are matched too, but never supply the ``component_id``,
    which is null if the component contains only such rows.
    """
    return _assign_duplicate_groups(docs, shingle_size, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``near_duplicate_groups``.

    The row with the minimum id is kept. Ties are broken by text hash, then by full-row hash.
    """
    sort_key = F.struct(F.isnull("doc_id"), *KEY)
    canonical_keys = materialize(
        _assign_duplicate_groups(docs, shingle_size, max_distance)
        .groupBy("group", *KEY)
        .count()
        .groupBy("group")
        .agg(F.min_by(F.struct(*KEY, "count"), sort_key).alias("keeper"))
        .select("keeper.*")
    )
    unique_docs = corpus.filter_by_key(docs, canonical_keys.filter(F.col("count") == 1))
    duplicate_keys = canonical_keys.filter(F.col("count") > 1)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        corpus.deduplicate_documents(
            corpus.filter_by_key(docs, materialize(duplicate_keys))
        )
    )


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each row's ``KEY`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are hashed with XXH64.
    A text shorter than ``shingle_size`` words is treated as a single shingle. Tied bits are zero.
    """
    words = corpus.extract_matches(
        corpus.lower_ascii(F.col("text")), corpus.WORD_PATTERN
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_size + 1, F.lit(1))
    )
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            F.concat_ws(" ", F.slice("words", start, shingle_size))
        ),
    )
    return (
        corpus.select_keyed_text(docs)
        .select(*KEY, words.alias("words"))
        .select(*KEY, F.when(F.size("words") > 0, hashes).alias("hashes"))
        .mapInArrow(_fingerprint_batches, "doc_id long, digest long, fingerprint long")
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, TEXTS_PER_BATCH):
        yield batch.select(KEY).append_column(
            "fingerprint", _majority_bits(batch["hashes"])
        )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    offsets = list_offsets(hashes)
    bin_offsets = owners(offsets) * 256
    hash_counts = np.diff(offsets)[:, None]
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    result = np.empty((len(hashes), 8), np.uint8)
    for byte_idx in range(8):
        histogram = np.bincount(
            bin_offsets + hash_bytes[:, byte_idx], minlength=256 * len(hashes)
        )
        bit_counts = histogram.reshape(-1, 256) @ byte_to_bits
        result[:, byte_idx] = np.packbits(2 * bit_counts > hash_counts, axis=1)[:, 0]
    return pa.array(result.view(np.int64)[:, 0])


def find_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint`` pairs ``low < high`` within Hamming distance ``max_distance``.

    Pairs are not deduplicated: each appears once per cell it joins on.
    """
    low = _explode_nearby_cells(fingerprints, max_distance // 2).toDF("low", "cell")
    high = _explode_nearby_cells(fingerprints, max_distance - max_distance // 2).toDF(
        "high", "cell"
    )
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return (
        low.join(high.hint("merge"), "cell")
        .filter((F.col("low") < F.col("high")) & (distance <= max_distance))
        .select("low", "high")
    )


def _cell_key(bits: Column) -> Column:
    """Build the grid cell key by replacing each segment with its popcount."""
    low_bit_mask = sum(1 << shift for shift in range(0, BITS, SEGMENT_BITS))
    low_bits = bits.bitwiseAND(low_bit_mask)
    high_bits = F.shiftright(bits, 1).bitwiseAND(low_bit_mask)
    return F.shiftleft(low_bits.bitwiseAND(high_bits), 1).bitwiseOR(
        low_bits.bitwiseXOR(high_bits)
    )


def _explode_nearby_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint into one row per ``cell`` within Manhattan distance ``radius``."""
    moves = [(0, 0)] + [
        (shift, delta) for shift in range(0, BITS, SEGMENT_BITS) for delta in (-1, 1)
    ]
    exploded_moves = F.inline(F.array(*(F.struct(*map(F.lit, move)) for move in moves)))
    cell, shift = F.col("cell"), F.col("shift")
    count = F.call_function("shiftright", cell, shift).bitwiseAND(
        (1 << SEGMENT_BITS) - 1
    )
    new_count = count + F.col("by")
    neighbour_cell = cell.bitwiseXOR(
        F.call_function("shiftleft", count.bitwiseXOR(new_count), shift)
    )

    cells = fingerprints.select(
        "fingerprint", _cell_key(F.col("fingerprint")).alias("cell")
    )
    for step in range(radius):
        cells = (
            cells.select("*", exploded_moves.alias("shift", "by"))
            .filter(new_count.between(0, SEGMENT_BITS))
            .select("fingerprint", neighbour_cell.alias("cell"))
        )
        cells = cells.distinct() if step else cells
    return cells


def _assign_duplicate_groups(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``KEY``, ``fingerprint``, ``component_id`` and non-null ``group``."""
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_size))
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = find_similar_pairs(nodes, max_distance)
    labelled = materialize(
        label_components(nodes, "fingerprint", edges, "group", "size")
    )
    component_ids = labelled.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = join_skewed(
        labelled, component_ids, ["group"], spread_by="fingerprint"
    )
    return join_skewed(
        doc_fingerprints, component_lookup, ["fingerprint"], spread_by="doc_id"
    )
