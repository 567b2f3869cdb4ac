"""An n-gram language model with Katz backoff, for scoring documents by log-likelihood.

The probability of an observed n-gram is its count, less a Good-Turing discount if it is rare,
divided by its context's count. The discounted probability mass is redistributed to the words unseen
in that context, in proportion to their probability at the next lower order. Each context's backoff
weight normalizes its probabilities to sum to exactly 1 over the vocabulary plus one unknown token.
No n-grams are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.batches import blocks, lengths_to_offsets, concat_ranges, split_words
from tallyward.llm.shards import (
    ENTRIES_SCHEMA,
    Part,
    ShardedTable,
    reduce_shards,
    combine_and_partition,
    map_parts,
    lookup_and_apply,
    pack,
    unpack,
)
from tallyward.sources.workspace import materialize, scratch_copy, eager_shuffle_cleanup

TOKENS_PER_SHARD = 1_000_000
BYTES_PER_TOKEN = 6
# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED = 5

UNKNOWN, START, FIRST_WORD = 0, 1, 2
END_HASH = 0

TEXTS_SCHEMA = "part long, doc_ids array<long>, lengths array<long>, tokens binary"
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class Discounts(NamedTuple):
    """One n-gram order's discounts for counts 0 to ``MAX_DISCOUNTED + 1``, and its totals."""

    taken: np.ndarray
    distinct: int
    total: int
    freed: float

    @classmethod
    def good_turing(cls, count_of_counts: Mapping[int, int], total: int) -> Discounts:
        """Estimate Katz discounts from the number of n-grams with each count.

        On small or atypical corpora the estimate can fall outside its valid range. In that case the
        cutoff is lowered, and as a last resort only singletons are discounted, by 0.5.
        """
        n = np.array(
            [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED + 2)],
            float,
        )
        amounts = np.zeros(len(n))
        amounts[1] = 0.5
        for cutoff in range(MAX_DISCOUNTED, 1, -1):
            counts = np.arange(1, cutoff + 1)
            if (
                n[counts].all()
                and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
            ):
                adjusted = (counts + 1) * n[counts + 1] / n[counts]
                discount_ratios = (adjusted / counts - correction) / (1 - correction)
                if ((0 < discount_ratios) & (discount_ratios < 1)).all():
                    amounts[counts] = counts * (1 - discount_ratios)
                    break
        return cls(amounts, sum(count_of_counts.values()), total, float(amounts @ n))

    def of(self, counts: np.ndarray) -> np.ndarray:
        return self.taken.take(counts.astype(np.int64), mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model whose tables stay in the shared directory until the application ends.

    Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
    Null or blank text yields only the end token. Every row is counted and scored, including
    duplicates and rows with a null ID. A model trained on no rows has an empty vocabulary and
    scores every text as 0. A long text ends its block and uses memory proportional to its length.
    """

    vocabulary: ShardedTable
    counts: tuple[ShardedTable, ...]
    contexts: tuple[ShardedTable, ...]
    discounts: tuple[Discounts, ...]
    tokens_per_shard: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 2, tokens_per_shard: int = TOKENS_PER_SHARD
    ) -> KatzModel:
        """Train on all n-grams up to ``order``. ``tokens_per_shard`` only bounds task memory."""
        tokenized = _split_blocks(docs, tokens_per_shard)
        with eager_shuffle_cleanup(docs.sparkSession), scratch_copy(
            tokenized
        ) as encoded:
            sizes = encoded.agg(F.sum("n_words"), F.sum("n_tokens")).first()
            vocab_shards, ngram_shards = (
                math.ceil((size or 1) / tokens_per_shard) for size in sizes
            )
            model = cls(
                _build_vocabulary(encoded, vocab_shards), (), (), (), tokens_per_shard
            )
            with scratch_copy(model._with_ids(encoded)) as texts:
                tables = [
                    _count_ngrams(texts, n, ngram_shards if n > 1 else vocab_shards)
                    for n in range(1, order + 1)
                ]
        with eager_shuffle_cleanup(docs.sparkSession):
            for counts in tables:
                model = model._extended(counts)
        return model

    @property
    def train_tokens(self) -> int:
        return self.discounts[0].total

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and two log10 text probabilities.

        ``score`` comes from this model, and ``base_score`` from an add-one smoothed unigram model.
        """
        order = len(self.counts)
        discounts = self.discounts
        tokenized = _split_blocks(docs, self.tokens_per_shard)
        with eager_shuffle_cleanup(docs.sparkSession), scratch_copy(
            tokenized
        ) as encoded:
            texts = materialize(self._with_ids(encoded))
        return lookup_and_apply(
            texts,
            self.counts + self.contexts,
            lambda block: _backoff_keys(_grams(block, order)),
            partial(_score_block, discounts),
            SCORES_SCHEMA,
        )

    def _with_ids(self, encoded: DataFrame) -> DataFrame:
        """Map block-local token IDs to global vocabulary IDs."""

        def remap_ids(block: Part, found: list[np.ndarray]) -> pa.Table:
            ids = found[0][0].astype(np.int64)[unpack(block["tokens"])]
            return _build_texts_row(
                block["part"], block["doc_ids"], block["lengths"], ids
            )

        return lookup_and_apply(
            encoded,
            [self.vocabulary],
            lambda block: [unpack(block["words"])],
            remap_ids,
            TEXTS_SCHEMA,
        )

    def _extended(self, counts: ShardedTable) -> KatzModel:
        """Return the model extended by one order, given that order's n-gram counts."""
        discounts = _estimate_discounts(counts)
        contexts = (self._backoff_weights(counts, discounts),) if self.counts else ()
        return replace(
            self,
            counts=(*self.counts, counts),
            contexts=self.contexts + contexts,
            discounts=(*self.discounts, discounts),
        )

    def _backoff_weights(
        self, next_order: ShardedTable, discounts: Discounts
    ) -> ShardedTable:
        """Compute the total count and backoff weight of each context in the next n-gram order."""
        lower_discounts = self.discounts
        n_shards = self.counts[-1].shards

        def sum_contexts(shard: Part, found: list[np.ndarray]) -> pa.Table:
            [counts] = unpack(shard["values"], float)
            sums = np.stack(
                [
                    counts,
                    discounts.of(counts),
                    _compute_probabilities(lower_discounts, found),
                ]
            )
            return combine_and_partition(unpack(shard["keys"])[:-1], sums, n_shards)

        def compute_weights(_: int, sums: np.ndarray) -> np.ndarray:
            total, reserved_mass = _reserve_unseen_mass(sums[0], sums[1])
            lower_unseen_mass = np.maximum(1 - sums[2], np.finfo(float).eps)
            return np.stack([total, reserved_mass / total / lower_unseen_mass])

        chunks = lookup_and_apply(
            next_order.rows,
            self.counts + self.contexts,
            lambda shard: _backoff_keys(unpack(shard["keys"])[1:]),
            sum_contexts,
            ENTRIES_SCHEMA,
        )
        return ShardedTable(
            materialize(reduce_shards(chunks, compute_weights)),
            n_shards,
            values_per_key=2,
        )


def _reserve_unseen_mass(total, reserved_mass):
    """Reserve one pseudocount for unseen words wherever no count was discounted."""
    return total + (reserved_mass == 0), reserved_mass + (reserved_mass == 0)


def _backoff_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the n-grams' lookup keys: their suffixes, shortest first, then the suffix contexts."""
    suffixes = [ngrams[-n:] for n in range(1, len(ngrams) + 1)]
    return suffixes + [suffix[:-1] for suffix in suffixes[1:]]


def _compute_probabilities(
    discounts: Sequence[Discounts], found: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the probability of each n-gram's last word from its ``_backoff_keys`` lookups."""
    counts_by_order = found[: len(discounts)]
    contexts = found[len(discounts) :]

    def compute_at_order(n: int) -> np.ndarray:
        [counts], discount = counts_by_order[n - 1], discounts[n - 1]
        if n == 1:
            total, reserved_mass = _reserve_unseen_mass(discount.total, discount.freed)
            unseen_prob = reserved_mass / total
        else:
            total, weight = contexts[n - 2]
            unseen_prob = np.where(total > 0, weight, 1) * compute_at_order(n - 1)
        seen_prob = (counts - discount.of(counts)) / np.maximum(total, 1)
        return np.where(counts > 0, seen_prob, unseen_prob)

    return compute_at_order(len(discounts))


def _score_block(
    discounts: Sequence[Discounts], block: Part, found: list[np.ndarray]
) -> pa.Table:
    [counts], unigrams = found[0], discounts[0]
    per_token = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + 1) / (unigrams.total + unigrams.distinct + 1)),
        "score": np.log10(_compute_probabilities(discounts, found)),
    }
    starts = lengths_to_offsets(block["lengths"])[:-1]
    sums = {name: np.add.reduceat(values, starts) for name, values in per_token.items()}
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    return pa.table({"doc_id": doc_ids, "n_tokens": block["lengths"], **sums})


def _build_texts_row(part: int, doc_ids, lengths, tokens: np.ndarray) -> pa.Table:
    list_type = pa.list_(pa.int64())
    columns = {
        "doc_ids": pa.array([doc_ids], list_type),
        "lengths": pa.array([lengths], list_type),
    }
    return pa.table({"part": [part], **columns, "tokens": [pack(tokens)]})


def _split_blocks(docs: DataFrame, tokens_per_block: int) -> DataFrame:
    """Tokenize texts into one row per block: word hashes (``words``) and indices (``tokens``)."""
    block_bytes = BYTES_PER_TOKEN * tokens_per_block

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_part = TaskContext.get().partitionId() << 32
        for part, block in enumerate(blocks(batches, block_bytes), first_part):
            words = split_words(pc.ascii_lower(block["text"]))
            hashes = np.append(words.fingerprints()[0].view(np.int64), END_HASH)
            tokens = np.insert(
                words.codes.astype(np.int64), words.offsets[1:], len(hashes) - 1
            )
            lengths = np.diff(words.offsets) + 1
            yield from (
                _build_texts_row(
                    part, block["doc_id"].to_pylist(), lengths, tokens[None]
                )
                .append_column("words", [[pack(hashes[None])]])
                .append_column("n_words", [[len(hashes)]])
                .append_column("n_tokens", [[len(tokens)]])
                .to_batches()
            )

    schema = f"{TEXTS_SCHEMA}, words binary, n_words long, n_tokens long"
    return corpus.select_keyed_text(docs).drop("digest").mapInArrow(tokenize, schema)


def _build_vocabulary(encoded: DataFrame, n_shards: int) -> ShardedTable:
    """Map each word hash to an ID. Frequent words get small IDs, which compress well."""

    def count_words(block: Part) -> pa.Table:
        counts = np.bincount(unpack(block["tokens"])[0])
        return combine_and_partition(unpack(block["words"]), counts[None], n_shards)

    def assign_ids(shard: int, counts: np.ndarray) -> np.ndarray:
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        return (FIRST_WORD + rank * n_shards + shard).astype(float)

    chunks = map_parts(encoded.select("words", "tokens"), count_words, ENTRIES_SCHEMA)
    return ShardedTable(materialize(reduce_shards(chunks, assign_ids)), n_shards)


def _grams(block: Part, n: int) -> np.ndarray:
    """Return the n-gram of IDs ending at each token, left-padding each text with ``START``."""
    [tokens], lengths = unpack(block["tokens"]), np.array(block["lengths"])
    position = concat_ranges(np.zeros_like(lengths), lengths)
    return np.stack(
        [
            np.where(position >= lag, np.roll(tokens, lag), START)
            for lag in reversed(range(n))
        ]
    )


def _count_ngrams(texts: DataFrame, n: int, n_shards: int) -> ShardedTable:
    def count_block(block: Part) -> pa.Table:
        ngrams = _grams(block, n)
        return combine_and_partition(ngrams, np.ones((1, ngrams.shape[1])), n_shards)

    return ShardedTable(
        materialize(reduce_shards(map_parts(texts, count_block, ENTRIES_SCHEMA))),
        n_shards,
    )


def _estimate_discounts(counts: ShardedTable) -> Discounts:
    def build_histogram(shard: Part) -> pa.Table:
        [values] = unpack(shard["values"], float)
        capped = np.minimum(values, MAX_DISCOUNTED + 2).astype(np.int64)
        bin_counts = np.bincount(capped)
        total = np.bincount(capped, values).astype(np.int64)
        return pa.table(
            {"count": np.arange(len(bin_counts)), "grams": bin_counts, "total": total}
        )

    bins = map_parts(
        counts.rows.select("values"),
        build_histogram,
        "count long, grams long, total long",
    )
    rows = bins.groupBy("count").sum("grams", "total").collect()
    return Discounts.good_turing(
        {count: n for count, n, _ in rows}, sum(row[2] for row in rows)
    )
