"""Detect credentials in text, using a random forest to filter out false positives.

High-recall regexes match any string that could be a key, token or password. Most matches are long
words, identifiers, checksums or placeholders. The classifier is trained on labelled findings, with
features for length, character class transitions, dictionary word coverage, document path and
surrounding words.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.batches import blocks
from tallyward.llm.corpus import KEY
from tallyward.llm.learning import lot
from tallyward.sources.workspace import materialize

# Matches a quoted value in an assignment, a value assigned to a password, or a long run of
# Base64, hexadecimal or JWT characters.
CANDIDATE_PATTERN = re.compile(
    r"""[:=] ?["']([^\s"']{8,})["']"""
    r"""|[:=](?<=(?i:sword|asswd)[:=]) ?([^\s"']{8,})"""
    r"""|(?<![\w+/-])([\w+/-]{16,}(?:\.[\w-]{16,})*={0,2})""",
    re.ASCII,
)
# Matches a credential-like name. The assignment is optional to avoid rescanning long names.
CREDENTIAL_NAME_PATTERN = re.compile(
    r"(?:auth|cred|key|pass|pwd|secret|token)[\w.-]*"
    r"""(?P<assignment>["']?\]?[ \t]*(?::=|=>|[:=])[ \t]*)?""",
    re.ASCII | re.IGNORECASE,
)
# Matches the value assigned to such a name, either quoted or up to its terminating delimiter.
ASSIGNED_VALUE_PATTERN = re.compile(
    r"""["']([^\s"']{8,})["']|([^\s"']{8,}?)(?=["']|[,;.]?(?:\s|\Z))""", re.ASCII
)
REDACTED = "[SECRET]"
CONTEXT_CHARACTERS = 60
WORDS_BEFORE, WORDS_AFTER = 3, 2
MIN_WORD, MAX_WORD = 3, 20
BLOCK_BYTES = 8 << 20

CHARACTER_CLASSES = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "digit": "[0-9]",
    "other": "[^a-zA-Z0-9]",
}
CANDIDATE_FIELDS = {
    "row": pa.int64(),
    "start": pa.int64(),
    "value": pa.string(),
    "before": pa.string(),
    "after": pa.string(),
}


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Extract candidate secrets, ready to be labelled for ``SecretScanner.train``.

    Returns the ``KEY`` columns, ``path`` (read from the named column), ``start`` (a zero-based code
    point offset), ``value``, and the context ``before`` and ``after`` it.
    """
    path_col = (
        corpus.column(path).cast("string") if path else F.lit(None).cast("string")
    )
    schema = "doc_id long, digest long, path string, start long, value string"
    return corpus.select_keyed_text(docs, path_col.alias("path")).mapInArrow(
        _extract_candidates, f"{schema}, before string, after string"
    )


def find_frequent_words(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the most frequent ASCII-letter words in the corpus, for use as a dictionary."""
    counts = (
        corpus.select_keyed_text(docs)
        .select("text")
        .mapInArrow(_count_words, "word string, n long")
    )
    totals = counts.groupBy("word").agg(F.sum("n").alias("n"))
    # Materialize before collecting so that the per-task top-k lists are merged on an executor.
    top_words = materialize(totals.orderBy(F.desc("n"), "word").limit(size))
    return sorted(word for word, _ in top_words.collect())


@dataclass(frozen=True)
class SecretScanner:
    """Scans the full text of each row for secrets, regardless of length.

    Null and empty texts produce no findings, and a null path adds no tokens. Duplicate rows and
    rows with a null id are reported as usual. The score threshold is inclusive.
    A secret nested inside a longer one is not reported separately.
    """

    forest: PipelineModel
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_findings: int = 200_000,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on candidates labelled with a boolean ``is_secret``, skipping null labels.

        Larger inputs are downsampled to about ``max_findings`` rows. Both classes must be present.
        """
        columns = ["path", "value", "before", "after"]
        labelled_df = materialize(
            findings.dropna(subset=["value", "is_secret"]).select(
                *columns, F.col("is_secret").cast("double").alias("label")
            )
        )
        label_counts = dict(labelled_df.groupBy("label").count().collect())
        if len(label_counts) < 2:
            raise ValueError(
                "Training needs findings that are secrets and findings that are not"
            )
        sampled_df = labelled_df.filter(
            lot(*columns) < max_findings / sum(label_counts.values())
        )
        # Random forest sampling depends on partitioning and row order. Sort the bounded sample in
        # a single partition so that training is reproducible across clusters.
        train_df = materialize(_with_features(sampled_df, dictionary))
        train_df = train_df.repartition(1).sortWithinPartitions(*columns, "label")
        features = [*_shape_features(), "coverage", "clue_flags"]
        stages = [
            CountVectorizer(
                inputCol="clues", outputCol="clue_flags", vocabSize=300, binary=True
            ),
            VectorAssembler(inputCols=features, outputCol="x"),
            RandomForestClassifier(
                featuresCol="x",
                numTrees=40,
                maxDepth=10,
                featureSubsetStrategy="0.2",
                seed=seed,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df), dictionary)

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each candidate is a real secret."""
        scored = self.forest.transform(_with_features(candidates, self.dictionary))
        return scored.select(
            *candidates.columns, vector_to_array("probability")[1].alias("score")
        )

    def scan(
        self, docs: DataFrame, path: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per secret: ``doc_id``, ``path``, ``start``, ``value`` and ``score``."""
        secrets = _drop_nested_secrets(
            self._secrets(docs, path, threshold), [*KEY, "path"]
        )
        return secrets.select("doc_id", "path", "start", "value", "score")

    def redact(
        self, docs: DataFrame, path: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return all rows, with each secret in ``text`` replaced by ``REDACTED``."""
        span = F.struct("start", (F.col("start") + F.length("value")).alias("end"))
        secrets = _drop_nested_secrets(self._secrets(docs, path, threshold), KEY)
        spans_df = secrets.groupBy(*KEY).agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        )

        def redact_spans(result: Column) -> dict[str, Column]:
            text, spans = F.col("text"), result["spans"]
            clean_segments = F.zip_with(
                F.concat(F.array(F.lit(0)), spans["end"]),
                F.concat(spans["start"], F.array(F.length(text))),
                lambda start, end: F.substring(text, start + 1, end - start),
            )
            return {"text": F.coalesce(F.array_join(clean_segments, REDACTED), text)}

        return corpus.annotate(docs, materialize(spans_df), redact_spans)

    def _secrets(
        self, docs: DataFrame, path: str | None, threshold: float
    ) -> DataFrame:
        return self.score(find_candidates(docs, path)).filter(
            F.col("score") >= threshold
        )


def _drop_nested_secrets(secrets: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop secrets that are contained in a longer secret in the same document."""
    end = F.col("start") + F.length("value")
    by_start = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_end = F.max(end).over(by_start.rangeBetween(Window.unboundedPreceding, -1))
    is_outermost = (end > F.zeroifnull(prev_max_end)) & (
        end == F.max(end).over(by_start)
    )
    return (
        secrets.withColumn("outermost", is_outermost)
        .filter("outermost")
        .drop("outermost")
    )


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return sorted candidate spans, including long tokens nested inside assigned values."""
    spans = {match.span(match.lastindex) for match in CANDIDATE_PATTERN.finditer(text)}
    last_end = 0
    for name in CREDENTIAL_NAME_PATTERN.finditer(text):
        is_assigned = name["assignment"] and name.end() >= last_end
        if is_assigned and (value := ASSIGNED_VALUE_PATTERN.match(text, name.end())):
            spans.add(value.span(value.lastindex))
            last_end = value.end()
    return sorted(spans)


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, BLOCK_BYTES):
        candidates = []
        for row, text in enumerate(block["text"].to_pylist()):
            for start, end in _find_candidate_spans(text):
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                candidates.append((row, start, text[start:end], before, after))
        fields = pa.array(candidates, pa.struct(CANDIDATE_FIELDS)).flatten()
        columns = dict(zip(CANDIDATE_FIELDS, fields))
        rows = columns.pop("row")
        yield pa.record_batch(
            {name: block[name].take(rows) for name in (*KEY, "path")} | columns
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, BLOCK_BYTES):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(block["text"])).flatten()
        tokens, counts = tokens.value_counts().flatten()
        words = pc.ascii_trim(tokens, string.punctuation)
        is_word = pc.match_substring_regex(words, f"^[a-z]{{{MIN_WORD},{MAX_WORD}}}$")
        yield pa.record_batch({"word": words, "n": counts}).filter(is_word)


def _shape_features() -> dict[str, Column]:
    """Build feature columns for a value's length and character class transition frequencies."""
    length = F.greatest(F.length("value"), F.lit(1))
    transitions = {
        f"{first}_to_{second}": f"{CHARACTER_CLASSES[first]}(?={CHARACTER_CLASSES[second]})"
        for first in CHARACTER_CLASSES
        for second in CHARACTER_CLASSES
    }
    patterns = {**transitions, "same_to_same": r"(.)(?=\1)"}
    counts = {
        name: F.regexp_count("value", F.lit(pattern))
        for name, pattern in patterns.items()
    }
    return {
        "length": length,
        **{name: count / length for name, count in counts.items()},
    }


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Return the fraction of a value's characters that are covered by dictionary words."""

    def compute_batch_coverage(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            automaton.add_word(word.lower())
        automaton.make_automaton()

        def compute_coverage(value: str) -> float:
            matches = automaton.iter(value) if len(automaton) else ()
            covered = {
                end - offset for end, length in matches for offset in range(length)
            }
            return len(covered) / max(len(value), 1)

        for values in batches:
            yield pa.array(
                map(compute_coverage, pc.utf8_lower(values).to_pylist()), pa.float64()
            )

    return F.arrow_udf(compute_batch_coverage, "double")("value")


def _context_tokens() -> Column:
    """Return tokens from the path and around the value, each prefixed with its source column."""

    def tokenize(col_name: str) -> Column:
        words = corpus.extract_matches(
            F.coalesce(col_name, F.lit("")), r"\p{Lu}?\p{Ll}+|\p{L}+"
        )
        return F.transform(
            words, lambda word: F.concat(F.lit(f"{col_name}:"), F.lower(word))
        )

    is_assigned = F.col("before").rlike(r"""(?:=>|[:=])[ \t]*["']?$""")
    return F.concat(
        tokenize("path"),
        F.slice(F.reverse(tokenize("before")), 1, WORDS_BEFORE),
        F.slice(tokenize("after"), 1, WORDS_AFTER),
        F.array(F.when(is_assigned, "assigned").otherwise("bare")),
    )


def _with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    return candidates.withColumn(
        "coverage", _dictionary_coverage(dictionary)
    ).withColumns({**_shape_features(), "clues": _context_tokens()})
