"""Detect and remove benchmark contamination in training documents.

Texts are compared as words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Matching therefore ignores ASCII case, punctuation and whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.corpus import KEY
from tallyward.operators.relational import join_groups
from tallyward.sources.workspace import materialize

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATORS}]+"

BROADCAST_BYTES = 64 << 20
# Per-entry overhead of a broadcast hash table, excluding the text.
ENTRY_BYTES = 64


class BenchmarkIndex:
    """N-gram index of benchmark items (``item_id``, ``text``) for decontaminating any corpus.

    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. A
    document word is contaminated if it falls inside a matching n-gram. The n-grams are broadcast
    if their estimated size fits in ``broadcast_bytes``, so only matches are shuffled. Larger
    benchmarks fall back to a shuffle join with the same result.

    Null and empty texts have no words, in both items and documents. Duplicate items count once.
    Items with a null id produce matches but are omitted from ``item_ids``. Duplicate documents and
    those with a null id are checked like any other. Processing time is linear in text length.
    """

    def __init__(
        self,
        items_df: DataFrame,
        ngram_size: int = 10,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self._item_grams = materialize(_item_grams(items_df, ngram_size))
        ngrams_df = self._item_grams.select("width", "gram").distinct()
        sizes = (
            ngrams_df.groupBy("width")
            .agg(F.sum(F.octet_length("gram") + ENTRY_BYTES))
            .collect()
        )
        self._widths = sorted(width for width, _ in sizes) or [ngram_size]
        hashed_df = ngrams_df.select(
            F.xxhash64(F.split("gram", " ")).alias("gram_hash"), "gram"
        )
        can_broadcast = sum(size for _, size in sizes) <= broadcast_bytes
        self._grams = F.broadcast(hashed_df) if can_broadcast else hashed_df
        self._is_broadcast = can_broadcast

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted matching ``item_ids`` per row."""
        hits_df = materialize(self._hits(docs))
        item_ids_df = (
            join_groups(
                hits_df.select(*KEY, "gram").distinct(), self._item_grams, ["gram"]
            )
            .groupBy(*KEY)
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        contaminated_df = join_groups(_collect_hit_positions(hits_df), item_ids_df, KEY)
        word_counts_df = corpus.select_keyed_text(docs).select(
            *KEY,
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
        )
        return join_groups(word_counts_df, contaminated_df, KEY, "left").select(
            "doc_id",
            "n_words",
            F.coalesce(F.array_size("positions"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop rows that contain a contaminated word, leaving the others unchanged."""
        return corpus.exclude_by_key(
            docs, materialize(self._hits(docs).select(*KEY).distinct())
        )

    def drop_spans(self, docs: DataFrame) -> DataFrame:
        """Remove contaminated words and their trailing separators from ``text``, keeping all rows."""

        def remove_spans(result: Column) -> dict[str, Column]:
            text = F.col("text")
            positions = result["positions"]
            segments = corpus.extract_matches(text, f"{WORD_PATTERN}[{SEPARATORS}]*")
            clean_text = F.array_join(corpus.drop_positions(segments, positions), "")
            prefix = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
            return {
                "text": F.when(positions.isNull(), text).otherwise(
                    F.concat(prefix, clean_text)
                )
            }

        return corpus.annotate(
            docs, materialize(_collect_hit_positions(self._hits(docs))), remove_spans
        )

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Find every n-gram occurrence by joining on its hash, then verifying the exact text."""
        windows_df = _explode_windows(
            corpus.select_keyed_text(docs)
            .select(*KEY, _extract_words().alias("words"))
            .withColumn("width", F.explode(F.lit(self._widths)))
        )
        window_hash = F.xxhash64(_window_words())
        window_text = F.array_join(_window_words(), " ")
        if not self._is_broadcast:
            # Avoid shuffling the document's full word array with every window.
            windows_df = windows_df.withColumns(
                {"hash": window_hash, "words": window_text}
            )
            window_hash = F.col("hash")
            window_text = F.col("words")
        # An equality would become a join key, building the text of every window, not just the hits.
        is_exact_match = window_text.between(F.col("gram"), F.col("gram"))
        return windows_df.join(
            self._grams, (window_hash == F.col("gram_hash")) & is_exact_match
        ).select(*KEY, "start", "width", "gram")


def _extract_words() -> Column:
    return corpus.extract_matches(
        corpus.lower_ascii(corpus.text_or_empty()), WORD_PATTERN
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Emit one row per ``start`` index of a sliding window of size ``width`` over ``words``."""
    last_start = F.size("words") - F.col("width")
    return df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("width"))


def _item_grams(items_df: DataFrame, ngram_size: int) -> DataFrame:
    tokenized_df = items_df.select(
        "item_id", _extract_words().alias("words")
    ).withColumn(
        "width", F.greatest(F.least(F.size("words"), F.lit(ngram_size)), F.lit(1))
    )
    ngram = F.array_join(_window_words(), " ").alias("gram")
    return _explode_windows(tokenized_df).select("item_id", "width", ngram).distinct()


def _collect_hit_positions(hits_df: DataFrame) -> DataFrame:
    span_positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    positions = F.array_distinct(F.flatten(F.collect_set(span_positions)))
    return hits_df.groupBy(*KEY).agg(positions.alias("positions"))
