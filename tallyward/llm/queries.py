"""Jobs that run the text operators with production settings on a directory of tables.

When an operator returns full texts or token lists, its job reports SHA-256 digests instead, which
are enough to compare two runs. Call the operator directly to get the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.bpe import BytePairTokenizer
from tallyward.llm.decontamination import BenchmarkIndex
from tallyward.llm.html_extraction import extract_main_text
from tallyward.llm.katz import KatzModel
from tallyward.llm.language import LanguageModel
from tallyward.llm.line_dedup import drop_repeated_lines
from tallyward.llm.neighbours import PartitionIndex
from tallyward.llm.simhash import near_duplicate_groups
from tallyward.llm.substring_dedup import drop_repeated_passages

HELD_OUT_FOLD = 2


def tokenize_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the BPE tokenizer and report token counts and digests."""
    tokenizer = BytePairTokenizer.multilingual(tokenizer_dir)
    ids = F.col("ids")
    return tokenizer.encode(corpus.read(spark, source, "documents")).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(tokenizer.pack(ids), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(ids), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    benchmark = BenchmarkIndex(corpus.read(spark, source, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark.report(corpus.read(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_neighbours(
    spark: SparkSession, source: str, query_every: int = 100
) -> DataFrame:
    """Find ten approximate nearest neighbours for each id divisible by ``query_every``."""
    embeddings = corpus.read(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return PartitionIndex.build(embeddings).search(queries)


def deduplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the last one."""
    return drop_repeated_lines(corpus.read(spark, source, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(corpus.text_or_empty(), 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, source: str, order: int = 2
) -> DataFrame:
    """Score all documents with a Katz backoff model trained on six of seven folds."""
    docs = corpus.read(spark, source, "documents")
    is_held_out = corpus.in_fold(7, HELD_OUT_FOLD)
    model = KatzModel.train(docs.filter(~is_held_out), order)
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def extract_pages(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, removing per-host boilerplate."""
    extracted = extract_main_text(corpus.read(spark, source, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = corpus.read(spark, source, "documents").select(
        "doc_id", "text", "lang", corpus.in_fold(4, HELD_OUT_FOLD).alias("held_out")
    )
    model = LanguageModel.train(docs.filter(~F.col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def deduplicate_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages of twenty or more words, keeping the first occurrence."""
    return drop_repeated_passages(corpus.read(spark, source, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of two."""
    groups = near_duplicate_groups(corpus.read(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
