"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All but the last preserve their input columns. The underlying operators in ``tallyward.llm`` define
how null, empty, long and duplicate rows are handled; every stage returns an empty DataFrame for
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.bpe import BytePairTokenizer
from tallyward.llm.decontamination import BenchmarkIndex
from tallyward.llm.language import LanguageModel
from tallyward.llm.line_dedup import drop_repeated_lines
from tallyward.llm.simhash import drop_near_duplicates
from tallyward.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop clearly unknown languages.

    Null texts and texts with no letters are dropped. A missing label alone does not exclude a row.
    """
    return LanguageModel.train(docs).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. No rows are dropped."""
    metadata_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    packed_df = docs.select(
        "doc_id", "text", F.struct(*map(corpus.column, metadata_cols)).alias("others")
    )
    column_exprs = {name: F.col("others")[name] for name in metadata_cols}
    if "n_chars" in column_exprs:
        column_exprs["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return drop_repeated_lines(packed_df).select(
        *(
            column_exprs[name].alias(name) if name in column_exprs else name
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one document per near-duplicate cluster, choosing the lowest ID."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return BenchmarkIndex(corpus.read(spark, sf_dir, "benchmark")).drop_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and the decoded ``text`` for each document."""
    tokenizer = BytePairTokenizer.multilingual()
    token_ids = F.col("ids")
    return tokenizer.encode(docs).withColumns(
        {
            "n_tokens": F.size(token_ids).cast("long"),
            "text": tokenizer.decode(token_ids).cast("string"),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared workspace."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
