"""Language identification with a small byte-level convolutional network.

Texts are split into fixed-length windows. The network embeds each byte, convolves the window with
filters of several widths, max-pools each filter's activations and feeds them to a softmax layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm import corpus
from tallyward.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from tallyward.llm.learning import (
    optimize_with_adam,
    log_softmax,
    lot,
    random_weights,
    softmax,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

WINDOW = 128
PADDING = 256
EMBEDDING = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 32
SPAN = max(FILTER_WIDTHS)

EXCERPT_BYTES = 1024
WINDOWS_PER_BATCH = 64


class ByteNetwork:
    """Byte-level CNN. Filters are zero-padded to equal width, so one matmul applies them all."""

    def __init__(self, n_classes: int, rng: np.random.Generator):
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self.in_filter = np.repeat(np.arange(SPAN), EMBEDDING)[:, None] < widths
        self.embedding = rng.normal(0, 0.5, (PADDING + 1, EMBEDDING)).astype(np.float32)
        self.filters = (
            random_weights(rng, SPAN * EMBEDDING, len(widths)) * self.in_filter
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = random_weights(rng, len(widths), n_classes)
        self.output_bias = np.zeros(n_classes, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        _, feature_maps = self._convolve(windows)
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        return pooled @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        pooled = np.maximum(
            np.take_along_axis(feature_maps, max_indices, 0)[0] + self.filter_bias, 0
        )

        d_logits = softmax(pooled @ self.output + self.output_bias)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.output.T) * (pooled > 0)
        d_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(d_feature_maps, max_indices, d_pooled[None], 0)
        d_feature_maps = d_feature_maps.reshape(len(patches), -1)
        d_bytes = (d_feature_maps @ self.filters.T).reshape(-1, EMBEDDING)
        patch_bytes = _convolution_patches(windows).ravel()
        d_embedding = [
            np.bincount(patch_bytes, grad, PADDING + 1) for grad in d_bytes.T
        ]
        return [
            np.stack(d_embedding, axis=1),
            (patches.T @ d_feature_maps) * self.in_filter,
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches, and the feature maps shaped (position, window, filter)."""
        patches = self.embedding.take(_convolution_patches(windows), axis=0).reshape(
            -1, SPAN * EMBEDDING
        )
        return patches, (patches @ self.filters).reshape(WINDOW, len(windows), -1)


@dataclass(frozen=True)
class LanguageModel:
    """Classifies each row as one of the trained ``languages``, using only its full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if there were no
    labelled training examples. Rows are classified independently, so duplicates and null IDs have
    no effect. Ties resolve to the alphabetically first language. Longer texts just use more windows.
    """

    languages: Sequence[str]
    network: ByteNetwork | None

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        sample_size: int = 8000,
        steps: int = 500,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

        Samples about ``sample_size`` rows, and at most twice that, balanced across languages. Each
        row contributes an excerpt of ``EXCERPT_BYTES`` from a pseudorandom offset.
        """
        examples = _sample_excerpts(labelled, sample_size)
        if not examples:
            return cls([], None)
        languages, labels = np.unique(
            [lang for lang, _ in examples], return_inverse=True
        )
        data, offsets = to_byte_buffer(pa.array([excerpt for _, excerpt in examples]))
        class_offsets = lengths_to_offsets(np.bincount(labels))
        rng = np.random.default_rng(seed)
        network = ByteNetwork(len(languages), rng)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_labels = rng.integers(len(languages), size=WINDOWS_PER_BATCH)
            batch_indices = rng.integers(
                class_offsets[batch_labels], class_offsets[batch_labels + 1]
            )
            # Truncate about half of the windows to simulate short texts.
            lengths = np.minimum(
                rng.integers(8, 2 * WINDOW, len(batch_indices)), WINDOW + SPAN
            )
            max_shift = np.maximum(
                offsets[batch_indices + 1] - offsets[batch_indices] - lengths, 0
            )
            starts = offsets[batch_indices] + rng.integers(max_shift + 1)
            ends = np.minimum(starts + lengths, offsets[batch_indices + 1])
            return network.gradients(
                _build_padded_windows(data, starts, ends), batch_labels
            )

        optimize_with_adam(network.weights(), compute_batch_gradients, steps, rate=0.02)
        return cls(languages.tolist(), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language (``lang_pred``) and its ``score`` to every row."""
        temp_col = corpus.unique_column_name(docs, "prediction")
        return (
            docs.withColumn(temp_col, self._prediction())
            .withColumns(
                {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
            )
            .drop(temp_col)
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        Rows are returned unchanged, and ``languages`` defaults to all trained languages. An
        untrained model has no basis for rejecting text with letters, so it keeps all such rows.
        """
        if self.network is None:
            return docs.filter(_has_letter())
        allowed = self.languages if languages is None else languages

        def is_accepted(prediction: Column) -> Column:
            return prediction["lang_pred"].isin(*allowed) & (
                prediction["score"] >= min_score
            )

        return docs.filter(corpus.evaluate_once(self._prediction(), is_accepted))

    def _prediction(self) -> Column:
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if self.network is None:
            return unknown
        network = self.network
        languages = pa.array(self.languages)

        def predict(texts: pa.Array) -> pa.Array:
            probs = _predict_probabilities(network, texts)
            columns = [
                languages.take(probs.argmax(axis=1)),
                pa.array(probs.max(axis=1)),
            ]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        predicted = F.arrow_udf(predict, "lang_pred string, score double")(
            corpus.text_or_empty()
        )
        return F.when(_has_letter(), predicted).otherwise(unknown)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_excerpts(labelled: DataFrame, sample_size: int) -> list[tuple[str, bytes]]:
    valid_docs = labelled.select("lang", "text").filter(
        F.isnotnull("lang") & _has_letter()
    )
    counts = dict(valid_docs.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column holds more than {MAX_LANGUAGES} different values"
        )
    if not counts:
        return []
    fractions = [sample_size / len(counts) / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    n_positions = F.greatest(F.octet_length("text") - EXCERPT_BYTES + 1, F.lit(1))
    start = F.pmod(F.hash("text"), n_positions) + 1
    excerpt = F.substring(F.col("text").cast("binary"), start, F.lit(EXCERPT_BYTES))
    sampled_rows = (
        valid_docs.filter(lot("text") < fraction)
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy(lot("lang", "excerpt"))
        .head(2 * sample_size)
    )
    return sorted((lang, bytes(excerpt)) for lang, excerpt in sampled_rows)


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build padded windows that overlap enough for a filter to see every byte n-gram once."""
    positions = starts[:, None] + np.arange(WINDOW + SPAN - 1)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _convolution_patches(windows: np.ndarray) -> np.ndarray:
    return sliding_window_view(windows, SPAN, axis=1).transpose(1, 0, 2)


def _predict_probabilities(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """Return each text's language probabilities: the normalized geometric mean over its windows."""
    data, offsets = to_byte_buffer(texts)
    n_windows = -(-np.diff(offsets) // WINDOW)
    text_indices = owners(lengths_to_offsets(n_windows))
    starts = offsets[text_indices] + WINDOW * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    ends = offsets[text_indices + 1]
    window_weights = np.minimum(ends - starts, WINDOW) / (ends - offsets[text_indices])
    mean_log_probs = np.zeros((len(texts), len(network.output_bias)))
    for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        log_probs = log_softmax(
            network.logits(_build_padded_windows(data, starts[batch], ends[batch]))
        )
        np.add.at(
            mean_log_probs, text_indices[batch], log_probs * window_weights[batch, None]
        )
    return softmax(mean_log_probs)
