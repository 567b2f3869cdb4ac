"""Byte-level byte-pair encoding (BPE) with a given table of merge ranks.

Texts are pre-tokenized into words. Spark higher-order functions apply the merges to the bytes of
each distinct word, looking up pair ranks in a literal map. Document text is never shuffled.

A bounded number of common words are encoded up front and broadcast to the tasks as a cache. Every
other word is encoded once per text that contains it. The cache is only an optimization.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.batches import (
    to_byte_buffer,
    to_list_array,
    blocks,
    list_offsets,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from tallyward.llm.corpus import evaluate_once
from tallyward.llm.learning import lot

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

BLOCK_BYTES = 8 << 20
MAX_CACHED_WORDS = 1 << 19
# The cache is built from a 10% sample of the corpus, capped at about this many bytes of text.
CACHE_TEXT_BYTES = 36 << 20
MAX_CACHED_WORD_LENGTH = 32
# Merging in Spark SQL is quadratic in word length. Longer words are merged with a heap instead.
MAX_SQL_WORD_LENGTH = 256

# During merging, each part of a word is packed into one integer. From high to low, its bits hold
# the rank of its merge with the next part, its position, its token and the next part's token. The
# minimum part is therefore the next merge to apply, and its low bits are the rank lookup key.
TOKEN_BITS = 18
POSITION_SHIFT = 2 * TOKEN_BITS
RANK_SHIFT = POSITION_SHIFT + MAX_SQL_WORD_LENGTH.bit_length()
NO_TOKEN = (1 << TOKEN_BITS) - 1
RANK_BUCKETS = 65521

# Each text becomes runs of cached tokens and distinct rare words. `order` indexes concat(runs, rare).
SPLIT_SCHEMA = (
    "doc_id long, runs array<array<int>>, rare array<array<long>>, order array<int>"
)


class BytePairTokenizer:
    """BPE tokenizer matching ``tiktoken`` without special tokens. A token's rank is also its id.

    ``ranks`` must contain all 256 single bytes. It is embedded in the query plan, and the maximum
    rank of 262,142 limits its size.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte"
            )
        if not 0 <= min(ranks.values()) <= max(ranks.values()) < NO_TOKEN:
            raise ValueError(f"Ranks must lie between 0 and {NO_TOKEN - 1}")
        self.ranks, self.pattern = dict(ranks), pattern
        self.size = max(ranks.values()) + 1

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairTokenizer:
        """Load a vocabulary from a local file with one Base64 token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def multilingual(cls, directory: str | None = None) -> BytePairTokenizer:
        """Load the multilingual vocabulary from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        directory = directory or os.environ["TOKENIZER_DIR"]
        return cls.from_file(os.path.join(directory, MULTILINGUAL_RANKS))

    def encode(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Tokenize each row's full text, returning ``doc_id`` and the token ``ids``.

        Null or empty text produces no tokens. Rows are encoded independently, including duplicates
        and rows with null ids. Merges of equal rank are applied left to right. ``block_bytes``
        limits task memory without affecting the result; an oversized text ends its block.
        """
        texts_df = corpus.select_keyed_text(docs).drop("digest")
        ranks, pattern = self.ranks, self.pattern
        broadcast_cache = docs.sparkSession.sparkContext.broadcast(
            self._memo(texts_df, block_bytes)
        )
        pa.default_memory_pool().release_unused()

        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cache = broadcast_cache.value.combine_chunks()
            for block in blocks(batches, block_bytes):
                yield _split_at_rare_words(block, pattern, ranks, cache)

        def encode_rare_words(rank_map: Column) -> Column:
            return F.transform("rare", lambda word: _apply_bpe_merges(word, rank_map))

        def concat_in_order(segments: Column) -> Column:
            return F.flatten(F.transform("order", lambda index: segments[index]))

        split_df = corpus.with_large_literal(
            texts_df.mapInArrow(split_texts, SPLIT_SCHEMA), "ranks", self._rank_map
        )
        ids = evaluate_once(
            F.concat("runs", evaluate_once(F.col("ranks"), encode_rare_words)),
            concat_in_order,
        )
        return split_df.select("doc_id", ids.alias("ids"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return _decode_tokens(
            ids, [tokens_by_id.get(rank, b"") for rank in range(self.size)]
        )

    def pack(self, ids: Column) -> Column:
        """Serialize token ids as little-endian uint32, the format training jobs memory-map."""
        return _decode_tokens(
            ids, [rank.to_bytes(4, "little") for rank in range(self.size)]
        )

    def _memo(self, texts_df: DataFrame, block_bytes: int) -> pa.Table:
        """Build the ``word`` to ``ids`` cache: all tokens plus up to ``MAX_CACHED_WORDS`` words."""
        ranks, pattern = self.ranks, self.pattern

        def extract_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, block_bytes):
                yield pa.record_batch({"word": _pretokenize(block["text"], pattern)[1]})

        def add_byte_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("parts", _to_byte_parts(batch["word"], ranks))
                for batch in batches
            )

        [total_bytes] = texts_df.agg(F.sum(F.octet_length("text"))).first()
        words_df = (
            texts_df.filter(
                lot("text") < min(0.1, CACHE_TEXT_BYTES / (total_bytes or 1))
            )
            .mapInArrow(extract_words, "word binary")
            .filter(F.length("word") <= MAX_CACHED_WORD_LENGTH)
            .distinct()
            .limit(MAX_CACHED_WORDS)
            .repartition(texts_df.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(add_byte_parts, "word binary, parts array<long>")
        )
        ids = evaluate_once(
            F.col("ranks"), partial(_apply_bpe_merges, F.col("parts"))
        ).alias("ids")
        encoded_df = corpus.with_large_literal(
            words_df, "ranks", self._rank_map
        ).select("word", ids)
        vocab_ids = to_list_array(
            np.arange(len(ranks) + 1), pa.array(ranks.values(), "int32")
        )
        vocab_table = pa.table({"word": list(ranks), "ids": vocab_ids})
        # Vocabulary entries go first: an exact token match wins even if no merges produce it.
        return pa.concat_tables(
            [vocab_table, encoded_df.toArrow().cast(vocab_table.schema)]
        )

    @cached_property
    def _rank_map(self) -> Column:
        """Lookup from each token pair to the rank of its concatenation, if that is a token.

        Spark map lookups are linear scans, so the pairs are hash-bucketed into an array of maps.
        """
        buckets: list[dict[int, int]] = [{} for _ in range(RANK_BUCKETS)]
        for token, rank in self.ranks.items():
            for boundary in range(1, len(token)):
                if token[:boundary] in self.ranks and token[boundary:] in self.ranks:
                    pair = (
                        self.ranks[token[:boundary]] << TOKEN_BITS
                        | self.ranks[token[boundary:]]
                    )
                    buckets[pair % RANK_BUCKETS][pair] = rank
        buckets_json = F.lit(json.dumps(buckets, separators=(",", ":")))
        return F.from_json(buckets_json, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )


def _decode_tokens(ids: Column, token_bytes: Sequence[bytes]) -> Column:
    tokens_json = json.dumps(
        [base64.b64encode(token).decode() for token in token_bytes]
    )
    # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
    lookup = F.from_json(F.lit(tokens_json), "array<binary>").cast("array<string>")
    return F.concat_ws(
        "", F.transform(ids, lambda token_id: F.get(lookup, token_id))
    ).cast("binary")


def _apply_bpe_merges(byte_parts: Column, rank_map: Column) -> Column:
    """Encode a word by repeatedly applying the lowest-ranked merge until none applies."""

    def long_lit(value: int) -> Column:
        return F.lit(value).cast("long")

    def mask_bits(part: Column, low: int, high: int) -> Column:
        return part.bitwiseAND(long_lit((1 << high) - (1 << low)))

    def mask_position(part: Column) -> Column:
        return mask_bits(part, POSITION_SHIFT, RANK_SHIFT)

    if_else = partial(F.call_function, "if")
    unmergeable = long_lit(NO_TOKEN << RANK_SHIFT)
    position_step = long_lit(1 << POSITION_SHIFT)

    def add_rank(part: Column) -> Column:
        pair = mask_bits(part, 0, POSITION_SHIFT)
        rank = F.coalesce(rank_map[pair % RANK_BUCKETS][pair], long_lit(NO_TOKEN))
        return F.shiftleft(rank, RANK_SHIFT).bitwiseOR(part)

    def merge_pair(parts: Column, best: Column) -> Column:
        right_part = parts[F.shiftright(mask_position(best), POSITION_SHIFT) + 1]
        merged_token = F.shiftright(best, RANK_SHIFT)
        pair = F.shiftleft(merged_token, TOKEN_BITS).bitwiseOR(
            mask_bits(right_part, 0, TOKEN_BITS)
        )

        def update_part(part: Column) -> Column:
            predecessor = mask_bits(part, TOKEN_BITS, RANK_SHIFT).bitwiseOR(
                merged_token
            )
            reranked = evaluate_once(
                if_else(part == best, mask_position(best).bitwiseOR(pair), predecessor),
                add_rank,
            )
            unshifted = if_else(
                mask_position(part) < mask_position(best) - position_step,
                part,
                reranked,
            )
            # Reindexing the later parts is cheaper than searching for the best part in the next step.
            return if_else(
                mask_position(part) > mask_position(best),
                part - position_step,
                unshifted,
            )

        merged = F.transform(F.array_remove(parts, right_part), update_part)
        return if_else(best < unmergeable, merged, parts)

    def merge_best_pair(parts: Column, _: Column) -> Column:
        return evaluate_once(F.array_min(parts), partial(merge_pair, parts))

    def extract_token_ids(parts: Column) -> Column:
        leading_parts = F.slice(parts, 1, F.size(parts) - 1)
        return F.transform(
            leading_parts, lambda part: mask_bits(part, 0, TOKEN_BITS).cast("int")
        )

    steps = F.array_repeat(F.lit(None), F.size(byte_parts) - 2)
    return F.aggregate(
        steps, F.transform(byte_parts, add_rank), merge_best_pair, extract_token_ids
    )


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word with a heap in O(n log n), giving the same ids as ``_apply_bpe_merges``."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap: list[tuple[int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        boundary = end_by_start.get(start)
        if end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode the matches of ``pattern``, returning per-text indices and the dictionary."""
    data, offsets = to_byte_buffer(texts)
    boundaries = np.unique(offsets)
    if pattern == SPLIT_PATTERN:
        # No match spans a visible character followed by a space. Splitting there yields mostly
        # duplicate segments, so the regex only needs to run on the distinct ones.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[boundaries] = True
        boundaries = offsets[0] + np.flatnonzero(
            is_boundary[offsets[0] : offsets[-1] + 1]
        )
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, buffers
    ).dictionary_encode()

    find_matches = partial(regex.compile(pattern).findall, concurrent=False)
    matches = pa.array(
        map(find_matches, segments.dictionary.to_numpy(False)), pa.list_(pa.binary())
    )
    words = matches.flatten().dictionary_encode()
    word_indices = to_list_array(list_offsets(matches), words.indices).take(
        segments.indices
    )
    text_offsets = list_offsets(word_indices)[np.searchsorted(boundaries, offsets)]
    return to_list_array(text_offsets, word_indices.flatten()), words.dictionary


def _to_byte_parts(words: pa.Array, ranks: Mapping[bytes, int]) -> pa.ListArray:
    """Pack each word for ``_apply_bpe_merges``: a ``NO_TOKEN`` sentinel, then one part per byte."""
    data, offsets = to_byte_buffer(words)
    byte_to_token = np.array([ranks[bytes([byte])] for byte in range(256)])
    tokens = byte_to_token[data[offsets[0] : offsets[-1]]]
    tokens = np.insert(tokens, offsets - offsets[0], NO_TOKEN)
    sizes = np.diff(offsets) + 1
    positions = concat_ranges(np.zeros_like(sizes), sizes)
    parts = positions << POSITION_SHIFT | tokens[:-1] << TOKEN_BITS | tokens[1:]
    return to_list_array(lengths_to_offsets(sizes), parts)


def _encode_cached_or_long_words(
    words: pa.Array, ranks: Mapping[bytes, int], cache: pa.Table
) -> pa.ListArray:
    """Return token ids for words that are cached or too long to merge in SQL, otherwise null."""
    if long_words := words.filter(
        pc.greater(pc.binary_length(words), MAX_SQL_WORD_LENGTH)
    ).to_pylist():
        long_word_ids = [_merge_long_word(word, ranks) for word in long_words]
        cache = pa.concat_tables(
            [cache, pa.table([long_words, long_word_ids], schema=cache.schema)]
        )
    return cache["ids"].take(pc.index_in(words, cache["word"])).combine_chunks()


def _split_at_rare_words(
    block: pa.RecordBatch, pattern: str, ranks: Mapping[bytes, int], cache: pa.Table
) -> pa.RecordBatch:
    word_indices, words = _pretokenize(block["text"], pattern)
    ids = _encode_cached_or_long_words(words, ranks, cache)
    offsets = list_offsets(word_indices)
    tokens = ids.take(word_indices.flatten())
    rare_positions = np.flatnonzero(tokens.is_null().to_numpy(False))
    rare_offsets = np.searchsorted(rare_positions, offsets)
    row_indices = np.arange(len(offsets))
    run_offsets = list_offsets(tokens)[np.insert(rare_positions, rare_offsets, offsets)]

    rare_rows = owners(rare_offsets)
    distinct_keys, inverse = np.unique_inverse(
        rare_rows << 32 | word_indices.flatten().to_numpy()[rare_positions]
    )
    distinct_offsets = np.searchsorted(distinct_keys >> 32, row_indices)
    run_counts = np.diff(rare_offsets) + 1
    rare_segment_indices = run_counts[rare_rows] + inverse - distinct_offsets[rare_rows]
    insert_positions = np.arange(len(inverse)) + rare_rows + 1
    order = np.insert(
        concat_ranges(np.zeros_like(run_counts), run_counts),
        insert_positions,
        rare_segment_indices,
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "runs": to_list_array(
                rare_offsets + row_indices, to_list_array(run_offsets, tokens.flatten())
            ),
            "rare": to_list_array(
                distinct_offsets,
                _to_byte_parts(words.take(distinct_keys & 0xFFFFFFFF), ranks),
            ),
            "order": to_list_array(
                2 * rare_offsets + row_indices, order.astype(np.int32)
            ),
        }
    )
