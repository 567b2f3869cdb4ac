"""Substring deduplication: remove long passages that occur earlier anywhere in a corpus.

Recompression assigns an anchor symbol to each sliding window of words, and adjacent windows
usually share an anchor. Only one row per *span* of such windows is shuffled to find duplicate
anchors. Their windows are then verified using a 128-bit fingerprint of the full window.

Each block of texts sends at most one row per key to either shuffle. Duplicates within a block are
resolved map-side and salted, so even a passage in a third of all documents creates no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.batches import (
    to_list_array,
    blocks,
    range_coverage_mask,
    list_offsets,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    split_words,
    group_start_mask,
)
from tallyward.llm.corpus import KEY
from tallyward.llm.recompression import find_anchors
from tallyward.operators.relational import join_groups
from tallyward.sources.workspace import materialize, eager_shuffle_cleanup

BLOCK_BYTES = 4 << 20

# A span packs its start position into the upper 32 bits and its window count into the lower 32.
SPAN_SCHEMA = "doc_id long, digest long, span long, is_repeated boolean"


def drop_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words`` and ``n_removed`` for each row.

    Words are split on ASCII whitespace and compared exactly; retained words are joined by a single
    space. A word is removed if it belongs to a sequence of ``window`` words that also starts
    earlier in the input, either under a smaller id or earlier in the same document.

    Null and blank texts have no words, and texts shorter than a window keep all of theirs. Rows
    with the same id and text count as one document and are not deduplicated against each other.
    Null ids sort last, and ties on id are broken by text hash. ``block_bytes`` bounds task memory
    and does not affect the result; a text that exceeds it becomes the last one in its block.
    """
    texts = corpus.select_keyed_text(docs)

    def group_spans_by_doc(spans: DataFrame) -> DataFrame:
        return spans.groupBy(*KEY).agg(F.collect_set("span").alias("spans"))

    def map_blocks(df: DataFrame, block_fn, schema: str) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(partial(block_fn, window), blocks(batches, block_bytes))

        return df.mapInArrow(process_partition, schema)

    anchored_spans = map_blocks(
        texts, _find_anchored_spans, f"{SPAN_SCHEMA}, anchor long"
    )
    anchor_count = F.count("*").over(Window.partitionBy("anchor"))
    candidate_spans = anchored_spans.withColumn("uses", anchor_count).filter(
        F.col("is_repeated") | (F.col("uses") > 1)
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        candidate_docs = join_groups(
            texts, materialize(group_spans_by_doc(candidate_spans)), KEY
        )

    hashed_spans = map_blocks(
        candidate_docs, _fingerprint_windows, f"{SPAN_SCHEMA}, hash_a long, hash_b long"
    )
    corpus_order = [F.asc_nulls_last("doc_id"), "digest", "span"]
    rank = F.rank().over(Window.partitionBy("hash_a", "hash_b").orderBy(*corpus_order))
    duplicate_spans = hashed_spans.withColumn("rank", rank).filter(
        F.col("is_repeated") | (F.col("rank") > 1)
    )

    schema = "doc_id long, text string, n_words long, n_removed long"
    return map_blocks(
        join_groups(texts, group_spans_by_doc(duplicate_spans), KEY, "left"),
        _remove_spans,
        schema,
    )


def _find_anchored_spans(window: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Group windows into spans by ``anchor`` and flag anchors that repeat within the block."""
    words = split_words(block["text"])
    symbols, positions = find_anchors(words.fingerprints()[0][words.codes], window)
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - window + 1, 0)
    )
    run_starts = np.flatnonzero(group_start_mask(symbols[starts], positions[starts]))
    anchors = symbols[starts[run_starts]]

    _, first_idx, inverse_idx, counts = np.unique_all(anchors)
    columns = _span_columns(
        block,
        words.offsets,
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )
    keys = _salt_keys(columns)
    keys[first_idx] = anchors[first_idx]
    return pa.record_batch(
        {
            **columns,
            "is_repeated": counts[inverse_idx] > 1,
            "anchor": keys.view(np.int64),
        }
    )


def _fingerprint_windows(window: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Hash candidate windows, emitting the block's first occurrences and spans of duplicates."""
    words = split_words(block["text"])
    starts = np.sort(concat_ranges(*_read_spans(block, words.offsets)))
    hashes = np.zeros((2, len(starts)), np.uint64)
    word_hashes = words.fingerprints()[:, words.codes]
    for offset in range(window):
        hashes = mix(hashes, word_hashes.take(starts + offset, axis=1))

    row_idx = _positions_to_rows(starts, words.offsets)
    corpus_pos = _document_ranks(block)[row_idx] << 32 | starts - words.offsets[row_idx]
    order = np.lexsort((corpus_pos, *hashes))
    is_first = group_start_mask(*hashes[:, order])
    first_idx = order[is_first]
    duplicates = np.sort(
        starts[
            order[corpus_pos[order] > corpus_pos[first_idx][np.cumsum(is_first) - 1]]
        ]
    )
    run_starts = np.flatnonzero(
        group_start_mask(duplicates - np.arange(len(duplicates)))
    )

    first_idx = np.sort(first_idx)
    span_starts = np.concatenate([starts[first_idx], duplicates[run_starts]])
    counts = np.concatenate(
        [np.ones_like(first_idx), np.diff(run_starts, append=len(duplicates))]
    )
    columns = _span_columns(block, words.offsets, span_starts, counts)
    keys = np.tile(_salt_keys(columns), (2, 1))
    keys[:, : len(first_idx)] = hashes[:, first_idx]
    hash_a, hash_b = keys.view(np.int64)
    columns["is_repeated"] = np.arange(len(counts)) >= len(first_idx)
    return pa.record_batch({**columns, "hash_a": hash_a, "hash_b": hash_b})


def _remove_spans(window: int, block: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(block["text"])
    starts, counts = _read_spans(block, words.offsets)
    keep_mask = ~range_coverage_mask(
        len(words.codes), starts, starts + counts + window - 1
    )
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    retained_words = to_list_array(
        offsets, words.distinct.cast(pa.string()).take(words.codes[keep_mask])
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "text": pc.binary_join(retained_words, " "),
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - offsets),
        }
    )


def _positions_to_rows(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, starts, side="right") - 1


def _span_columns(
    block: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> dict[str, pa.Array]:
    """Encode block-relative word positions as document-relative spans."""
    row_idx = _positions_to_rows(starts, offsets)
    span = pa.array((starts - offsets[row_idx]) << 32 | counts)
    return {**{name: block[name].take(row_idx) for name in KEY}, "span": span}


def _read_spans(
    block: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode spans into block-relative starts and window counts (inverse of ``_span_columns``)."""
    spans = block["spans"].flatten().to_numpy()
    return (
        offsets[owners(list_offsets(block["spans"]))] + (spans >> 32),
        spans & 0xFFFFFFFF,
    )


def _salt_keys(columns: dict[str, pa.Array]) -> np.ndarray:
    """Generate a unique shuffle key per span, for spans that do not need to be co-located."""
    doc_id, digest, span = (
        c.fill_null(0).to_numpy().view(np.uint64) for c in columns.values()
    )
    return mix(mix(digest, doc_id), span)


def _document_ranks(block: pa.RecordBatch) -> np.ndarray:
    """Return each row's dense rank in corpus order. Rows of the same document share a rank."""
    id_ranks, digest_ranks = (
        pc.rank(block[name], tiebreaker="dense").to_numpy() for name in KEY
    )
    return np.unique_inverse(id_ranks << 32 | digest_ranks).inverse_indices
