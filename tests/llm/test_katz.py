import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tallyward.llm import queries
from tallyward.llm.katz import Discounts, KatzModel
from tallyward.llm.shards import combine_and_partition, pack, unpack
from tests.llm.support import (
    make_corpus,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for offset in range(order):
                    self.followers[context[offset:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.taken = [
            Discounts.good_turing(counts, 0).taken.tolist()
            for counts in counts_of_counts
        ]
        self.normalised = cache(self.normalised)

    def events(self, text):
        tokens = [START] * (self.order - 1) + split_words(ascii_lower(text)) + [END]
        ngrams = zip(*(tokens[shift:] for shift in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def normalised(self, context):
        """Return the probabilities of the words seen in a context, and its backoff weight."""
        counts = self.followers[context]
        discounted = {
            word: n - self.taken[len(context)][min(n, 6)] for word, n in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        seen_probs = {word: n / total for word, n in discounted.items()}
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff_weight = self.normalised(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, texts):
        unigrams = self.followers[()]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        for events in map(self.events, texts):
            yield (
                len(events),
                sum(word in unigrams for _, word in events),
                sum(
                    math.log10((unigrams[word] + 1) / smoothed_total)
                    for _, word in events
                ),
                sum(math.log10(self.probability(*event)) for event in events),
            )


def test_good_turing_discounted_mass_equals_singleton_count():
    discounts = Discounts.good_turing(
        {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40, 7: 500}, 9999
    )
    # A count of 1 is discounted to (2 * 300 / 1000 - 0.24) / (1 - 0.24), where 0.24 = 6 * 40 / 1000.
    assert discounts.of(np.array([0, 1, 6, 70])) == pytest.approx(
        [0, 1 - 0.36 / 0.76, 0, 0]
    )
    assert discounts.freed == pytest.approx(1000)


def test_invalid_good_turing_estimate_falls_back_to_fixed_discount():
    assert Discounts.good_turing({1: 3, 2: 500}, 1003).taken.tolist() == [
        0,
        0.5,
        0,
        0,
        0,
        0,
        0,
    ]


def test_probabilities_sum_to_one_in_every_context():
    model = ReferenceKatzModel(
        [generate_text(1, 900, 30), *["always the same"] * 9], order=3
    )
    words = [*model.followers[()], UNKNOWN]
    for context in [*model.followers, (UNKNOWN, "w1"), (UNKNOWN, UNKNOWN)]:
        assert math.fsum(
            model.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_chunks_preserve_extreme_values_and_keys_wider_than_int64():
    values = np.array([[0, -1, 2**63 - 1], [0, 0, 0]])
    assert (unpack(pack(values)) == values).all()
    keys = np.array([[2**62, 1, 2**62, 1], [2**62, 2**62, 2**62, 0]])
    [chunk] = combine_and_partition(keys, np.ones((1, 4)), shards=1).to_pylist()
    assert unpack(chunk["keys"]).tolist() == [[1, 1, 2**62], [0, 2**62, 2**62]]
    assert unpack(chunk["values"], float).tolist() == [[1, 1, 2]]


def test_sharded_trigram_model_matches_reference_on_edge_cases(spark_as_if_large):
    train_rows = [
        *make_edge_case_rows(),
        *[(20, "always the same")] * 9,
        (21, generate_text(8, 9000, 40)),
    ]
    unseen_rows = [
        (30, generate_text(9, 300, 45)),
        (31, "always the other"),
        (32, "never heard of"),
    ]
    docs = make_corpus(spark_as_if_large, train_rows, clashing=True)
    model = KatzModel.train(docs, order=3, tokens_per_shard=3000)

    ids, texts = zip(*train_rows, *unseen_rows)
    expected = ReferenceKatzModel([text for _, text in train_rows], order=3).scores(
        texts
    )
    scores = model.score(
        make_corpus(spark_as_if_large, train_rows + unseen_rows, clashing=True)
    )
    assert_same_rows(
        scores.collect(), [(doc_id, *row) for doc_id, row in zip(ids, expected)]
    )


def test_empty_tables(spark):
    model = KatzModel.train(make_corpus(spark, []))
    assert model.train_tokens == 0
    assert collect_rows(model.score(make_corpus(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_corpus(spark, [])).collect() == []


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, small_clinic
):
    ids, texts = zip(*read_stored_rows(small_clinic, "documents", "doc_id", "text"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    model = ReferenceKatzModel(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], order=2
    )
    train_tokens = model.followers[()].total()

    result = queries.language_model_scores(spark, small_clinic).collect()
    rows = zip(ids, held_out, model.scores(texts))
    assert_same_rows(
        result,
        [
            (i, is_held_out, *row[:2], train_tokens, *row[2:])
            for i, is_held_out, row in rows
        ],
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
