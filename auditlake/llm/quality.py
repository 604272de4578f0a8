"""Document quality filtering with two heuristic rules and a classifier.

The classifier is a logistic regression on hashed word and character n-grams. It is trained on labelled
documents on the executors, calibrated on a held-out set, and applied in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import (
    CONTINUATION_BYTES,
    WHITESPACE,
    Texts,
    Words,
    iter_chunks,
    select_id_and_text,
    make_chunked_udf,
    mix_bits,
    rolling_hashes,
    add_package_to_worker_path,
    segment_sums,
    text_or_empty,
)
from auditlake.llm.labelled import PlattScaling, sample_labelled_documents, sigmoid
from auditlake.scratch import staged

SYMBOLS = b"#*$%&|<>"

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_CHARACTER_GRAMS = (1, 3)

_LEARNING_RATE = 2.0
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document must meet all of them to be kept."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    calibration: PlattScaling = PlattScaling()

    def margins(self, words: Words) -> np.ndarray:
        """Compute each text's raw margin, averaging weights per n-gram type to normalize for text length."""
        margins = np.full(len(words.texts), self.weights[-1], np.float64)
        for buckets, bounds in _hashed_ngrams(words):
            margins += segment_sums(self.weights.take(buckets), bounds) / np.maximum(
                np.diff(bounds), 1
            )
        return margins


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 16_000,
    rows_per_task: int = 1500,
    epochs: int = 10,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` (1 is good) on at most ``sample_size`` labelled documents.

    Each shard of the sample is fitted with AdaGrad, and the weights are averaged (Zinkevich et al., 2010).
    A fifth of the sample is held out for calibration. Without labels, every predicted probability is 0.5.
    """
    add_package_to_worker_path()
    with staged(
        sample_labelled_documents(documents, labels, "quality", sample_size)
    ) as sample:
        is_held_out = F.pmod("draw", F.lit(_CALIBRATION_SHARE)) == 0
        num_shards = sample.count() // rows_per_task + 1
        shards = sample.where(~is_held_out).groupBy(
            F.pmod(F.xxhash64("draw"), F.lit(num_shards)).alias("shard")
        )

        def fit_shard(shard: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "rows": [len(shard)],
                    "weights": [
                        _fit_partition(shard.sort_by("draw"), epochs).tobytes()
                    ],
                }
            )

        shard_models = shards.applyInArrow(
            fit_shard, "rows long, weights binary"
        ).collect()
        weights, total_rows = np.zeros(_BUCKETS + 1, np.float32), sum(
            shard_model.rows for shard_model in shard_models
        )
        for shard_model in sorted(shard_models):
            weights += np.frombuffer(shard_model.weights, np.float32) * (
                shard_model.rows / total_rows
            )

        def compute_margins(texts: Texts) -> np.ndarray:
            return QualityModel(weights).margins(Words(texts))

        calibration_rows = (
            sample.where(is_held_out)
            .select(make_chunked_udf(compute_margins, "double")("text"), "label")
            .collect()
        )
    return QualityModel(
        weights, PlattScaling.fit(*np.array(sorted(calibration_rows)).reshape(-1, 2).T)
    )


def assess_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics and the filter decision for each document. Words are split on ASCII whitespace.

    - ``doc_id``, ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (characters in ``SYMBOLS``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by n-grams repeated within the text, including the first occurrence
    - ``base_failed``: the text has too few words (including empty texts) or too many repeated words
    - ``probability``: calibrated probability that the document is high quality
    - ``kept``: the document passes both heuristic rules and meets the probability threshold
    """
    assessed = select_id_and_text(documents).select(
        "doc_id", _build_assessment_column(model, rules).alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*")


def drop_low_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that :func:`assess_quality` marks as ``kept``. Preserves all columns and needs no shuffle."""
    return documents.where(_build_assessment_column(model, rules)["kept"])


def _build_assessment_column(model: QualityModel, rules: QualityRules) -> Column:
    def assess(texts: Texts) -> dict:
        words = Words(texts)
        repeat_counts = _count_repeated_words(words, rules.repeat_window)
        fails_rules = (words.counts < rules.min_words) | (
            100 * repeat_counts > rules.max_repeat_percent * words.counts
        )
        probability = model.calibration(model.margins(words))
        return {
            "n_words": words.counts,
            "word_chars": segment_sums(words.ends - words.starts, words.bounds)
            - texts.count(CONTINUATION_BYTES),
            "n_symbols": texts.count(SYMBOLS),
            "n_dup_lines": list(map(_count_duplicate_lines, texts)),
            "n_repeat_words": repeat_counts,
            "base_failed": fails_rules,
            "kept": ~fails_rules & (probability >= rules.min_probability),
            "probability": probability,
        }

    counts_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return make_chunked_udf(
        assess,
        f"{counts_schema}, base_failed boolean, kept boolean, probability double",
    )(text_or_empty())


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    starts = words.window_starts(window_size)
    keys = rolling_hashes(words.hashes, window_size)[starts] + words.owners[
        starts
    ].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeat_start = np.zeros(len(words), np.int64)
    is_repeat_start[starts[order[duplicate_indices]]] = is_repeat_start[
        starts[order[duplicate_indices + 1]]
    ] = 1
    coverage = np.cumsum(is_repeat_start)
    coverage[window_size:] -= coverage[:-window_size].copy()
    return segment_sums(coverage > 0, words.bounds)


def _hashed_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and text boundaries for each n-gram type.

    There is one bucket index for the n-gram ending at each word or character. Word bigrams are hashed by the
    difference of their word hashes, so all bigrams of two identical words share one bucket.
    """
    for hashes in (
        words.hashes,
        mix_bits(words.hashes - _previous(words.hashes, words.bounds)),
    ):
        yield (hashes >> (64 - _BUCKET_BITS)).view(np.int64), words.bounds

    utf32_texts = Texts.of(
        pa.array(
            [text.decode(errors="replace").encode("utf-32-le") for text in words.texts],
            pa.binary(),
        )
    )
    code_points = utf32_texts.data.view("<u4")
    bounds = utf32_texts.bounds // 4
    hashes = np.zeros_like(code_points)
    for length in range(1, max(_CHARACTER_GRAMS) + 1):
        hashes = (_previous(hashes, bounds) + code_points) * np.uint32(0x9E3779B1)
        if length in _CHARACTER_GRAMS:
            yield hashes >> (32 - _BUCKET_BITS), bounds


def _previous(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Lag values by one position, filling with 0 at the start of each text."""
    shifted = np.concatenate([values[:1], values])
    shifted[bounds[bounds < len(values)]] = 0
    return shifted[: len(values)]


def _fit_partition(shard: pa.Table, epochs: int) -> np.ndarray:
    examples = [
        example
        for _, texts in iter_chunks(shard["text"].combine_chunks())
        for example in _sparse_features(Words(texts))
    ]
    weights = np.zeros(_BUCKETS + 1, np.float32)
    grad_sq_sums = np.full(_BUCKETS + 1, 1e-4, np.float32)
    for _ in range(epochs):
        for (buckets, frequencies), label in zip(examples, shard["label"].to_pylist()):
            gradient = frequencies * (label - sigmoid(weights[buckets] @ frequencies))
            grad_sq_sums[buckets] = updated_sums = (
                grad_sq_sums[buckets] + gradient * gradient
            )
            weights[buckets] += _LEARNING_RATE * gradient / np.sqrt(updated_sums)
    return weights


def _sparse_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's bucket indices and relative n-gram frequencies. The last feature is the intercept."""
    ngrams = list(_hashed_ngrams(words))
    for i in range(len(words.texts)):
        histograms = [
            np.unique(buckets[bounds[i] : bounds[i + 1]], return_counts=True)
            for buckets, bounds in ngrams
        ]
        buckets, inverse = np.unique(
            np.concatenate([*(indices for indices, _ in histograms), [_BUCKETS]]),
            return_inverse=True,
        )
        frequencies = np.concatenate(
            [*(counts / counts.sum() for _, counts in histograms), [1.0]]
        )
        yield buckets, np.bincount(inverse, frequencies).astype(np.float32)
