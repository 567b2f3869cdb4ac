import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import queries
from tallyward.llm.language import SPAN, WINDOW, ByteNetwork, LanguageModel
from tallyward.llm.learning import log_softmax
from tests.llm.support import make_corpus, make_edge_case_rows, read_stored_rows
from tests.support import collect_rows

# Synthetic languages. The first two differ only in the order of their letters.
SYLLABLES = {
    "aa": ["kat", "mor", "lis"],
    "bb": ["tak", "rom", "sil"],
    "cc": ["жу", "ля", "ды"],
}


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 30, seed))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        (None, generate_language_text("aa", 30)),
        ("dd", None),
        ("dd", ""),
        ("dd", "1234"),
    ]
    return LanguageModel.train(
        spark.createDataFrame(rows, "lang string, text string"), steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    windows = rng.integers(257, size=(4, WINDOW + SPAN - 1))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -log_softmax(network.logits(windows))[np.arange(4), labels].mean()

    for weight, gradient in zip(network.weights(), network.gradients(windows, labels)):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weight.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    mostly_bb = (
        f"{generate_language_text('aa', 3000)} {generate_language_text('bb', 30_000)}"
    )
    docs = make_corpus(
        spark,
        [
            (1, generate_language_text("aa", 3, 99)),
            (2, mostly_bb),
            (3, generate_language_text("cc", 3, 99)),
        ],
    )
    predicted = collect_rows(model.identify(docs), "doc_id", "lang_pred")
    assert sorted(predicted) == [(1, "aa"), (2, "bb"), (3, "cc")]


def test_edge_cases_and_column_name_collisions(spark, model):
    rows = [*make_edge_case_rows(), (8, "12 + 3 = 15 😀")]
    docs = make_corpus(spark, rows, clashing=True).withColumn(
        "score", F.lit("replaced")
    )
    result = collect_rows(model.identify(docs), "text", "lang_pred", "score")
    assert len(result) == len(rows)
    for text, language, score in result:
        if any(character.isalpha() for character in text or ""):
            assert language in model.languages and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0.0)


def test_filters_rows_by_language_and_score(spark, model):
    rows = [
        (1, generate_language_text("aa", 40)),
        (2, generate_language_text("bb", 40)),
        (3, "404"),
        (4, None),
    ]
    docs = make_corpus(spark, rows, clashing=True)
    assert model.keep(docs).columns == docs.columns
    assert sorted(collect_rows(model.keep(docs), "doc_id")) == [(1,), (2,)]
    assert collect_rows(model.keep(docs, ["bb"]), "doc_id") == [(2,)]
    assert model.keep(docs, min_score=1.1).isEmpty()


def test_empty_tables(spark, model):
    assert model.identify(make_corpus(spark, [])).collect() == []
    untrained = LanguageModel.train(
        spark.createDataFrame([], "lang string, text string")
    )
    docs = make_corpus(spark, [(1, "words"), (2, "404")])
    assert (
        collect_rows(untrained.identify(docs), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_rows(untrained.keep(docs)) == [(1, "words")]


def test_job_is_accurate_on_held_out_documents(spark, clinic):
    labels = dict(read_stored_rows(clinic, "documents", "doc_id", "lang"))
    result = queries.identify_languages(spark, clinic).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )
