import random

import numpy as np
import pytest

from tallyward.llm import queries, recompression
from tallyward.llm.substring_dedup import drop_repeated_passages
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    sha256,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows, window=20):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, text] = (doc_id, deduplicated_text, len(words), len(removed))
    return [results[row] for row in rows]


@pytest.mark.parametrize("window", [1, 2, 7, 20, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
def test_identical_windows_have_same_anchor_regardless_of_context(
    monkeypatch, alphabet, window
):
    monkeypatch.setattr(recompression, "WINDOWS_PER_SLICE", 777)
    rng = np.random.default_rng(alphabet)
    periodic = [
        np.tile(rng.integers(alphabet, size=period), 20) for period in range(1, 6)
    ]
    source = np.concatenate([rng.integers(alphabet, size=300), *periodic])
    excerpts = [
        source[start : start + 3 * window]
        for start in rng.integers(len(source), size=300)
    ]
    words = rng.integers(2**64, size=alphabet, dtype=np.uint64)[
        np.concatenate(excerpts)
    ]

    anchor_by_window = {}
    for start, (anchor_id, position) in enumerate(
        zip(*recompression.find_anchors(words, window))
    ):
        anchor = (anchor_id, position - start)
        assert 0 <= position - start < window
        assert (
            anchor_by_window.setdefault(words[start : start + window].tobytes(), anchor)
            == anchor
        )


def test_multiple_windows_share_an_anchor():
    words = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    anchor_ids, _ = recompression.find_anchors(words, 20)
    assert len(set(anchor_ids)) < len(words) / 6


def test_minimum_duplicate_length_is_twenty_words(spark):
    passage = generate_text(1, 20)
    short_passage = passage.rpartition(" ")[0]
    docs = [
        (1, f"a {passage} b"),
        (2, f"c\t{passage}\n d"),
        (3, f"e {short_passage} f"),
        (4, "x " * 25),
    ]
    assert sorted(collect_rows(drop_repeated_passages(make_corpus(spark, docs)))) == [
        (1, docs[0][1], 22, 0),
        (2, "c d", 22, 20),
        (3, docs[2][1], 21, 0),
        (4, "x", 25, 24),
    ]


@pytest.mark.parametrize("window, block_bytes", [(20, 1), (20, 1 << 20), (9, 3000)])
def test_edge_cases_and_small_vocabulary(spark_as_if_large, window, block_bytes):
    rng = random.Random(0)
    source = generate_text(7, 2000, vocabulary=2).split()
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(100, 400), 120):
        parts = [
            source[start : start + rng.randrange(40)]
            for start in rng.sample(range(2000), 3)
        ]
        rows.append(
            (doc_id, " ".join(parts[0] + parts[1] * rng.randrange(4) + parts[2]))
        )
    docs = make_corpus(spark_as_if_large, rows, clashing=True)
    result = drop_repeated_passages(docs, window, block_bytes)
    assert_same_rows(result.collect(), brute_force(rows, window))


def test_empty_table(spark):
    assert drop_repeated_passages(make_corpus(spark, [])).collect() == []


def test_job_matches_brute_force(spark, clinic):
    expected = brute_force(read_stored_rows(clinic, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.deduplicate_passages(spark, clinic).collect(),
        [
            (doc_id, num_words, num_removed, sha256(text))
            for doc_id, text, num_words, num_removed in expected
        ],
    )
