import re
from collections import defaultdict

import pytest

from tallyward.llm import queries
from tallyward.llm.decontamination import BenchmarkIndex
from tests.llm.support import (
    make_corpus,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    sha256,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_rows

QUESTION = "Which of the two trains arrives first at the northern station today?"


def make_benchmark_items(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if item_words := tokenize(text):
            for start in range(max(len(item_words) - 9, 1)):
                ngram_index[item_words[start : start + 10]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        doc_words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if doc_words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[doc_words[start : start + size]]
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            matched_ids - {None}
        )


def test_contamination_requires_ten_word_overlap_ignoring_formatting(spark):
    contaminated = "> Quiz: WHICH of-the two\ntrains, arrives first at the (northern) pole? Unknown."
    near_miss = "Which of the two trains arrives first at the pole?"
    docs = make_corpus(
        spark, [(1, contaminated), (2, near_miss), (3, None)], clashing=True
    )
    index = BenchmarkIndex(make_benchmark_items(spark, [(7, QUESTION)]))

    assert sorted(collect_rows(index.report(docs))) == [
        (1, 13, 10, [7]),
        (2, 10, 0, []),
        (3, 0, 0, []),
    ]
    assert_same_rows(
        index.drop_documents(docs).collect(), docs.filter("doc_id > 1").collect()
    )
    cleaned = index.drop_spans(docs)
    assert cleaned.columns == docs.columns
    assert sorted(collect_rows(cleaned, "doc_id", "text")) == [
        (1, "> Quiz: pole? Unknown."),
        (2, near_miss),
        (3, None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_report_handles_edge_cases_with_and_without_broadcast(
    spark_as_if_large, broadcast_bytes
):
    items = [
        *[(10, generate_text(1, 25))] * 2,
        (9, generate_text(1, 12)),
        (None, generate_text(4, 11)),
        (1, None),
        (2, "?!"),
        (3, "one"),
        (4, "école İstanbul"),
        (5, "École"),
    ]
    index = BenchmarkIndex(
        make_benchmark_items(spark_as_if_large, items), broadcast_bytes=broadcast_bytes
    )
    report = index.report(
        make_corpus(spark_as_if_large, make_edge_case_rows(), clashing=True)
    )
    assert_same_rows(report.collect(), brute_force(make_edge_case_rows(), items))


def test_report_handles_empty_benchmark_or_corpus(spark):
    empty_index = BenchmarkIndex(make_benchmark_items(spark, []))
    assert collect_rows(empty_index.report(make_corpus(spark, [(1, QUESTION)]))) == [
        (1, 12, 0, [])
    ]
    assert (
        BenchmarkIndex(make_benchmark_items(spark, [(1, QUESTION)]))
        .report(make_corpus(spark, []))
        .isEmpty()
    )


def test_benchmark_contamination_matches_brute_force(spark, clinic):
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in brute_force(
            read_stored_rows(clinic, "documents", "doc_id", "text"),
            read_stored_rows(clinic, "benchmark", "item_id", "text"),
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, clinic).collect(), expected)
