"""Recompression of word sequences, after Jeż, "Recompression: a simple and powerful technique".

Each round replaces runs of a repeated symbol, then pairs of a "left" and a "right" symbol, with new
symbols. A symbol's name is a hash of its children, and one bit of that hash marks it as left or
right. All tasks therefore assign the same names without sharing a dictionary.

Whether a symbol is created depends on its own words and a few surrounding ones: its context range,
or *reach*. Symbols whose context lies inside a window of words are created at every occurrence of
that window, regardless of the surrounding text. One such high-level symbol is selected as the
window's *anchor*, so identical windows always have identical anchors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tallyward.llm.batches import mix, group_start_mask

# Anchors a quarter of a window long rarely match by chance but still cover several windows each.
WINDOW_PER_ANCHOR = 4
GROWTH_PER_ROUND = 4 / 3
WINDOWS_PER_SLICE = 1 << 16


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes and their half-open word and context ranges."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in self))


def find_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and start offset for each sliding window of hashed words."""
    num_windows = max(len(words) - window + 1, 0)
    hashes = np.empty(num_windows, np.uint64)
    offsets = np.empty(num_windows, np.int64)
    target_length = min(math.ceil(window / WINDOW_PER_ANCHOR), 255)
    for start in range(0, num_windows, WINDOWS_PER_SLICE):
        end = start + WINDOWS_PER_SLICE
        chunk = words[start : end + window - 1]
        symbols = _recompress(
            chunk, rounds=math.ceil(math.log(target_length, GROWTH_PER_ROUND))
        )
        anchor_idx = _select_anchor_symbols(symbols, len(chunk), window, target_length)
        hashes[start:end], offsets[start:end] = (
            symbols.name[anchor_idx],
            symbols.start[anchor_idx] + start,
        )
    return hashes, offsets


def _recompress(words: np.ndarray, rounds: int) -> Symbols:
    """Return the input words and the symbols created in every round, in creation order."""
    start = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, start, start + 1, start, start + 1)
    all_symbols = [level]
    for round_number in range(rounds):
        level, runs = _compress_runs(level, words)
        level, pairs = _compress_pairs(level, round_number)
        all_symbols += [runs, pairs]
    return Symbols(*map(np.concatenate, zip(*all_symbols)))


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    # Comparing one word is usually enough to show that an adjacent symbol is different.
    may_match_previous = (
        words.take(level.start - 1, mode="clip") == words[level.end - 1]
    )
    may_match_next = words.take(level.end, mode="clip") == words[level.start]
    level = _extend_context(level, may_match_previous, may_match_next)
    level = level._replace(
        reach_start=np.minimum(level.reach_start, level.start - 1),
        reach_end=np.maximum(level.reach_end, level.end + 1),
    )
    return _merge_symbols(level, group_start_mask(level.name))


def _compress_pairs(level: Symbols, round_number: int) -> tuple[Symbols, Symbols]:
    is_left = (level.name & np.uint64(1 << round_number)).astype(bool)
    is_group_start = np.concatenate([[True], is_left[1:] | ~is_left[:-1]])
    return _merge_symbols(_extend_context(level, ~is_left, is_left), is_group_start)


def _extend_context(
    level: Symbols, uses_previous: np.ndarray, uses_next: np.ndarray
) -> Symbols:
    """Extend each symbol's context range to include those of the neighbours it depends on."""

    def extend_bounds(
        bounds: np.ndarray, sentinel: int, combine: np.ufunc
    ) -> np.ndarray:
        padded = np.pad(bounds, 1, constant_values=sentinel)
        previous, following = padded[:-2], padded[2:]
        return combine(
            bounds,
            combine(
                np.where(uses_previous, previous, bounds),
                np.where(uses_next, following, bounds),
            ),
        )

    return level._replace(
        reach_start=extend_bounds(level.reach_start, -1, np.minimum),
        reach_end=extend_bounds(level.reach_end, level.end[-1] + 1, np.maximum),
    )


def _merge_symbols(
    level: Symbols, is_group_start: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge each group into one symbol. Return the next level and its newly created symbols."""
    tail_idx = np.flatnonzero(~is_group_start)
    merged = level.take(np.flatnonzero(is_group_start))
    tails = level.take(tail_idx)
    group_ids = tail_idx - np.arange(1, len(tail_idx) + 1)
    np.maximum.at(merged.end, group_ids, tails.end)
    np.minimum.at(merged.reach_start, group_ids, tails.reach_start)
    np.maximum.at(merged.reach_end, group_ids, tails.reach_end)
    is_second = group_start_mask(group_ids)
    new_idx = group_ids[is_second]
    length = (merged.end[new_idx] - merged.start[new_idx]).astype(np.uint64)
    merged.name[new_idx] = mix(mix(merged.name[new_idx], length), tails.name[is_second])
    return merged, merged.take(new_idx)


def _select_anchor_symbols(
    symbols: Symbols, words: int, window: int, target_length: int
) -> np.ndarray:
    """Return the index into ``symbols`` of each window's anchor.

    Among symbols whose context fits in the window, prefer the longest (capped at ``target_length``
    words), then the shortest context, which covers the most windows. Break ties by hash, then index.
    """
    first = np.maximum(symbols.reach_end - window, 0)
    last = np.minimum(symbols.reach_start, words - window)
    indices = np.flatnonzero(first <= last)
    first = first[indices]
    last = last[indices]
    candidates = symbols.take(indices)
    length = np.minimum(candidates.end - candidates.start, target_length).astype(
        np.uint64
    )
    slack = np.minimum(
        window - candidates.reach_end + candidates.reach_start, 255
    ).astype(np.uint64)
    priority = (
        length << 56
        | slack << 48
        | candidates.name >> 48 << 32
        | indices.astype(np.uint64)
    )

    # Reverse sparse table: cover each symbol's windows with two power-of-two ranges. Record each
    # range at its first window, longest first, and push the maxima down to single windows.
    max_priority = np.zeros(words - window + 1, np.uint64)
    log2_spans = np.frexp(last - first + 1)[1] - 1
    for power in reversed(range(window.bit_length())):
        active = np.flatnonzero(log2_spans == power)
        np.maximum.at(max_priority, first[active], priority[active])
        np.maximum.at(max_priority, last[active] + 1 - (1 << power), priority[active])
        if half := (1 << power) // 2:
            max_priority[half:] = np.maximum(max_priority[half:], max_priority[:-half])
    return (max_priority & 0xFFFFFFFF).astype(np.int64)
