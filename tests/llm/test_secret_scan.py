"""All credentials here are random strings, made up for the tests."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tallyward.llm.secret_scan import (
    SecretScanner,
    find_candidates,
    find_frequent_words,
)
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

DICTIONARY = (
    "account factory handler invoice manager request service session table".split()
)
FINDINGS_SCHEMA = (
    "path string, value string, before string, after string, is_secret boolean"
)


def random_text(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def findings(seed: int, count: int) -> list[tuple]:
    """Generate secrets paired with false positives that differ in only one feature group."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        digest = random_text(rng, "0123456789abcdef", 40)
        key = random_text(rng, string.ascii_letters + string.digits, 32)
        words = "".join(rng.choices(DICTIONARY, k=4))
        letters = random_text(rng, string.ascii_lowercase, len(words))
        rows += [
            ("src/app.py", digest, 'token = "', '"', True),
            ("src/app.py", digest, 'commit = "', '"', False),
            ("src/app.py", key, 'key = "', '"', True),
            ("docs/example.md", key, 'key = "', '"', False),
            ("src/app.py", "x" * 32, 'key = "', '"', False),
            ("src/app.py", letters, 'key = "', '"', True),
            ("src/app.py", words, 'key = "', '"', False),
        ]
    return rows


@pytest.fixture(scope="module")
def scanner(spark):
    edge_cases = [
        (None, None, None, None, True),
        (None, "", None, None, False),
        ("a", "b", "", "", None),
    ]
    return SecretScanner.train(
        spark.createDataFrame(findings(0, 60) + edge_cases, FINDINGS_SCHEMA), DICTIONARY
    )


def test_candidate_offsets_are_in_code_points(spark):
    text = "é😀 pin='12345678' short='1234' password: hunter2!x\nABCDEFGHIJKLMNOP== tooshort"
    candidates = collect_rows(
        find_candidates(make_corpus(spark, [(1, text)])), "start", "value"
    )
    values = ["12345678", "hunter2!x", "ABCDEFGHIJKLMNOP=="]
    assert candidates == [(text.index(value), value) for value in values]


@pytest.mark.parametrize(
    "text, value",
    [
        ("password = hunter2!x", "hunter2!x"),
        ("api_key=Ab3$kP9!xQ2w", "Ab3$kP9!xQ2w"),
        ("secret: Zk81mQp0Lx, and more", "Zk81mQp0Lx"),
        ("PRIMARY_DATABASE_PASSWORD=p4$$w0rd", "p4$$w0rd"),
        ("auth: accessToken2 \t:=  Zk81mQp0Lx", "Zk81mQp0Lx"),
    ],
)
def test_finds_short_unquoted_values_in_credential_assignments(spark, text, value):
    docs = make_corpus(spark, [(1, text), (2, "colour = turquoise, token = short")])
    candidates = collect_rows(find_candidates(docs), "doc_id", "start", "value")
    assert (1, text.index(value), value) in candidates
    assert all(doc_id == 1 for doc_id, *_ in candidates)


def test_nested_candidates_are_scored_separately_but_reported_once(spark, scanner):
    inner_value = "Zk81mQp0LxAb3kP9xQ2w"
    values = {1: f"a7!{inner_value}#9", 2: f"{inner_value}#9"}
    docs = make_corpus(
        spark, [(doc_id, f"key = {value} end") for doc_id, value in values.items()]
    )
    candidates = collect_rows(find_candidates(docs), "doc_id", "value")
    assert_same_rows(candidates, [*values.items(), (1, inner_value), (2, inner_value)])
    assert_same_rows(
        collect_rows(scanner.scan(docs, threshold=0), "doc_id", "value"),
        [*values.items()],
    )
    assert (
        collect_rows(scanner.redact(docs, threshold=0), "text")
        == [("key = [SECRET] end",)] * 2
    )


def test_dictionary_contains_most_frequent_corpus_words(spark):
    docs = make_corpus(
        spark, [(1, "Table, table! of of of chair"), (2, "chair lamp"), (3, None)]
    )
    assert find_frequent_words(docs, size=2) == ["chair", "table"]


def test_classifier_is_accurate_on_held_out_findings(spark, scanner):
    scored = scanner.score(
        spark.createDataFrame(findings(1, 60), FINDINGS_SCHEMA)
    ).collect()
    assert sum((row.score >= 0.5) == row.is_secret for row in scored) >= 0.98 * len(
        scored
    )


def test_detects_and_redacts_secrets_among_edge_case_rows(spark, scanner):
    digest = random_text(random.Random(2), "0123456789abcdef", 40)
    filler = generate_text(6, 50_000)
    text = f'{filler}\ncommit = "{digest}"\n{filler}\ntoken = "{digest}"'
    rows = [*make_edge_case_rows(), (50, text), (50, text), (None, text)]
    docs = make_corpus(spark, rows, clashing=True).withColumn(
        "value", F.lit("src/app.py")
    )

    detected = collect_rows(
        scanner.scan(docs, path="value"), "doc_id", "start", "value"
    )
    assert_same_rows(
        detected, [(doc_id, text.rindex(digest), digest) for doc_id in (50, 50, None)]
    )
    redacted = scanner.redact(docs, path="value")
    expected = text[: text.rindex(digest)] + '[SECRET]"'
    assert redacted.columns == docs.columns
    assert_same_rows(
        collect_rows(redacted, "doc_id", "text"),
        [*make_edge_case_rows(), (50, expected), (50, expected), (None, expected)],
    )


def test_empty_tables(spark, scanner):
    assert scanner.scan(make_corpus(spark, [])).collect() == []
    assert find_frequent_words(make_corpus(spark, [])) == []
    with pytest.raises(ValueError, match="findings that are secrets"):
        SecretScanner.train(spark.createDataFrame([], FINDINGS_SCHEMA), DICTIONARY)
