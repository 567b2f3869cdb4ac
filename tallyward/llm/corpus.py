"""Shared helpers for text operators: document keys and joining results back to input rows.

A corpus is any DataFrame with an integer ``doc_id`` and a ``text`` column. The two form a composite
key, so ids may be null or non-unique: rows with the same id and text are one document and get the
same result, while rows that share only an id are processed independently. Other columns are never
read. A result column overwrites any input column of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.sources.tables import table_path

KEY = ("doc_id", "digest")
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source, table))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``KEY`` columns, ``text`` and any extra columns."""
    key_cols = (key_col.alias(name) for key_col, name in zip(_key_columns(), KEY))
    return docs.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def annotate(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join results to documents and set the columns returned by ``build_columns``.

    ``build_columns`` receives each row's result as a struct, or null if there is no match.
    ``results_df`` must have at most one row per ``KEY``.
    """
    joined_df, result_col = _join_on_key(docs, results_df, "left")
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        result_col
    )


def exclude_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``KEY`` is not in ``keys_df`` (left anti join)."""
    return _join_on_key(docs, keys_df.select(*KEY), "left_anti")[0]


def filter_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``KEY`` is in ``keys_df`` (left semi join)."""
    return _join_on_key(docs, keys_df.select(*KEY), "left_semi")[0]


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by document key, keeping the row with the lowest hash over all columns."""
    row = F.struct("*")
    min_hash_row = F.min_by(row, F.xxhash64(row.cast("string"))).alias("row")
    return docs.groupBy(*_key_columns()).agg(min_hash_row).select("row.*")


def _key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())


def _join_on_key(
    docs: DataFrame, results_df: DataFrame, how: str
) -> tuple[DataFrame, str]:
    result_col = unique_column_name(docs, "result")
    conditions = [
        key_col.eqNullSafe(F.col(result_col)[field])
        for key_col, field in zip(_key_columns(), KEY)
    ]
    return (
        docs.join(results_df.select(F.struct("*").alias(result_col)), conditions, how),
        result_col,
    )


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def with_large_literal(df: DataFrame, name: str, literal: Column) -> DataFrame:
    """Add a multi-megabyte literal column, which the next ``select`` must reference exactly once.

    Spark would print a plain literal in every plan it logs and retains, and serialize it to each
    task as an object graph. A scalar subquery is evaluated once and sent as one byte buffer.
    Referenced once, it is inlined into the expression; referenced twice, it is copied per row.
    """
    single_row_df = df.sparkSession.sql("VALUES (0)")
    return df.withColumn(name, single_row_df.select(literal.alias(name)).scalar())


def drop_positions(array_col: Column, positions: Column) -> Column:
    """Remove the elements at zero-based ``positions`` from a non-empty array in linear time."""

    def select_remaining(values: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(values) - 1), positions
        )
        return F.transform(remaining_positions, lambda position: values[position])

    return evaluate_once(array_col, select_remaining)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a stable hash of ``doc_id`` assigns a row to ``fold``. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
