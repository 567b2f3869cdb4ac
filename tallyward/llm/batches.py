"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class EncodedWords(NamedTuple):
    """Flattened, dictionary-encoded words of several texts. ``codes`` index into ``distinct``."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return the 128-bit hash of each distinct word as a ``(2, n)`` uint64 array."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8")
            .reshape(-1, 2)
            .T
        )


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each block at the row where total ``text`` size reaches ``max_bytes``."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        while len(sizes):
            num_rows = int(np.searchsorted(np.cumsum(sizes), remaining_bytes)) + 1
            pending.append(batch.slice(0, num_rows))
            remaining_bytes -= int(sizes[:num_rows].sum())
            batch = batch.slice(min(num_rows, len(sizes)))
            sizes = sizes[num_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
    split_texts = pc.ascii_split_whitespace(texts)
    flattened = split_texts.flatten()
    is_word = pc.binary_length(flattened).to_numpy() > 0
    encoded = flattened.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[list_offsets(split_texts)]
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of ``texts`` and their offsets into it."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists into ``lists.flatten()``."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mix(left: np.ndarray, right) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned 64-bit integers."""
    # Constants from the SplitMix64 generator.
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
