import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyward.llm import corpus
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text
from tests.support import collect_rows

NOTICE = "A notice that three documents share."
LEAKED_TEXT = generate_text(100, 15)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = spark.createDataFrame([(1, LEAKED_TEXT)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark, rows):
    extra_columns = {
        "lang": F.lit("xx"),
        "n_chars": F.length("text"),
        "n_lines": F.lit(-1),
    }
    return make_corpus(spark, rows, clashing=True).withColumns(extra_columns)


def test_each_stage_transforms_documents_and_preserves_schema(spark, folder):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, f"{generate_text(doc_id, 50)}\n{NOTICE}")
            for doc_id in (20, 21, 22)
        ),
        (23, generate_text(20, 50).upper()),
        (24, f"{generate_text(24, 50)} {LEAKED_TEXT}"),
        (25, "1234 5678"),
    ]
    docs, stage_outputs = documents(spark, rows), []
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES):
        input_dtypes = docs.dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/stage{stage_index}.parquet")
        docs = corpus.read(spark, folder, f"stage{stage_index}")
        assert stage is corpus_pipeline.tokenize or docs.dtypes == input_dtypes
        stage_outputs.append(
            {
                row.doc_id: row
                for row in docs.filter("doc_id BETWEEN 20 AND 29").collect()
            }
        )

    assert [len(output) for output in stage_outputs] == [5, 5, 4, 3, 3]
    assert (stage_outputs[1][21].n_chars, stage_outputs[1][21].n_lines) == (
        len(generate_text(21, 50)),
        -1,
    )
    expected_texts = {
        20: generate_text(20, 50),
        21: generate_text(21, 50),
        22: f"{generate_text(22, 50)}\n{NOTICE}",
    }
    assert {
        doc_id: row.text for doc_id, row in stage_outputs[-1].items()
    } == expected_texts
    assert all(row.n_tokens == len(row.ids) > 50 for row in stage_outputs[-1].values())


def test_empty_input_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []
