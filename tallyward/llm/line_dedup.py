"""Deduplicate lines that occur in many documents, such as licence notices and navigation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.corpus import KEY
from tallyward.operators.skew import join_skewed
from tallyward.sources.workspace import materialize

# 128 bits in total: a 64-bit hash would have thousands of collisions on a trillion distinct lines.
LINE_HASH = ["hash_a", "hash_b"]


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop repeated lines from ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on line feeds and compared after stripping ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_length`` code points that occurs under at least ``min_documents``
    distinct IDs is kept only in the document with the largest of those IDs.

    Null or empty text counts as one empty line and is left unchanged. A text whose lines are all
    dropped becomes empty. Duplicate rows count once and are cleaned identically. A row with a null
    ID neither counts towards the threshold nor retains a repeated line. Processing time is linear
    in text length.
    """
    lines = materialize(_hash_lines(docs, min_length))
    repeated_lines = materialize(
        lines.groupBy(*LINE_HASH)
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    dropped_positions = (
        join_skewed(lines, repeated_lines, LINE_HASH, spread_by="doc_id")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*KEY)
        .agg(F.collect_set("position").alias("positions"))
    )
    return corpus.annotate(docs, dropped_positions, _build_cleaned_columns)


def _split_lines() -> Column:
    return F.split(corpus.text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash of each line that is long enough to be deduplicated."""
    stripped = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(corpus.WHITE_SPACE))
    )
    hashes = (
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(LINE_HASH)
    )
    return (
        corpus.select_keyed_text(docs)
        .select(*KEY, F.posexplode(stripped).alias("position", "line"))
        .filter(F.length("line") >= min_length)
        .withColumn("line", corpus.lower_ascii(F.col("line")))
        .select(*KEY, "position", *hashes)
    )


def _build_cleaned_columns(dropped: Column) -> dict[str, Column]:
    positions = dropped["positions"]
    cleaned_text = F.array_join(corpus.drop_positions(_split_lines(), positions), "\n")
    return {
        "text": F.when(positions.isNull(), F.col("text")).otherwise(cleaned_text),
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_dropped": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
    }
