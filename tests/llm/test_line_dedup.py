from collections import defaultdict

from tallyward.llm import queries
from tallyward.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    CLASHING_COLUMNS,
    make_corpus,
    ascii_lower,
    make_edge_case_rows,
    sha256,
    read_stored_rows,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

NOTICE = "All rights are reserved."
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalise(line)) >= 20 and doc_id is not None:
                doc_ids_by_line[normalise(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_duplicate_line_is_retained_only_in_highest_doc_id(spark):
    docs = [
        (1, f"first\n  {NOTICE.upper()}\t\r\nshort line"),
        (2, NOTICE),
        (3, f"{NOTICE}\nshort line\n{NOTICE}"),
        (4, "short line"),
    ]
    assert sorted(
        collect_rows(drop_repeated_lines(make_corpus(spark, docs)), *RESULT_COLUMNS)
    ) == [
        (1, "first\nshort line", 3, 1),
        (2, "", 1, 1),
        (3, docs[2][1], 3, 0),
        (4, "short line", 1, 0),
    ]


def test_thresholds_use_document_frequency_and_code_point_length(spark):
    too_short = "é" * 19
    docs = [
        (1, f"{NOTICE}\n{NOTICE}\n{too_short}"),
        (2, f"{NOTICE}\n{too_short}"),
        (3, too_short),
    ]
    assert (
        collect_rows(drop_repeated_lines(make_corpus(spark, docs)), "n_dropped")
        == [(0,)] * 3
    )


def test_edge_cases_and_column_name_collisions(spark_as_if_large):
    rows = [
        *make_edge_case_rows(),
        (8, "\n".join([NOTICE, "own"] * 50_000)),
        (9, NOTICE),
        (10, NOTICE),
    ]
    result = drop_repeated_lines(make_corpus(spark_as_if_large, rows, clashing=True))
    assert result.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert_same_rows(collect_rows(result, *RESULT_COLUMNS), brute_force(rows))


def test_empty_table(spark):
    assert drop_repeated_lines(make_corpus(spark, [])).collect() == []


def test_job_matches_brute_force_without_python_udfs(spark, clinic):
    result = queries.deduplicate_lines(spark, clinic)
    expected = brute_force(read_stored_rows(clinic, "documents", "doc_id", "text"))
    assert_same_rows(
        result.collect(), [(i, n, d, sha256(text)) for i, text, n, d in expected]
    )
    assert "Python" not in get_query_plan(result)
