"""Toxicity scoring with boosted trees over a small set of rate and count features.

The feature lexicon is learned from the same labels as the trees. To avoid target leakage, training
features are computed out of fold, using a lexicon learned without the text in question. Likewise,
the isotonic calibration is fitted only on out-of-fold margins.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import (
    Texts,
    select_id_and_text,
    make_chunked_udf,
    segment_sums,
    text_or_empty,
)
from auditlake.llm.boosting import BoostedTrees
from auditlake.llm.labelled import IsotonicCalibration, sample_labelled_documents
from auditlake.llm.lexicon import TermCategory, Lexicon, NormalizedWords, learn_lexicons
from auditlake.scratch import staged

THRESHOLD = 0.7

FEATURES = (
    "surely_toxic_density",
    "surely_toxic_words",
    "likely_toxic_density",
    "likely_toxic_words",
    "insult_density",
    "profanity_density",
    "threat_density",
    "second_person_density",
    "abuse_near_second_person_density",
    "disguised_density",
    "disguised_abuse_density",
    "shouted_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
)

_PROXIMITY_WINDOW = 4


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees_by_fold: list[BoostedTrees]
    calibration: IsotonicCalibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Texts with no words score 0."""

        def predict_toxicity(texts: Texts) -> np.ndarray:
            normalized = NormalizedWords(texts)
            features = extract_features(
                normalized, self.lexicon.kinds(normalized.spellings)[normalized.codes]
            )
            margins = np.mean(
                [trees.margins(features) for trees in self.trees_by_fold], axis=0
            )
            return self.calibration(margins) * (normalized.words.counts > 0)

        return make_chunked_udf(predict_toxicity, "double")(F.make_valid_utf8(text))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 24_000,
    n_folds: int = 5,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from at most ``sample_size`` labelled documents.

    Texts stay on the executors; only their features are collected. With no toxic examples, all scores are 0.
    """
    sample_df = sample_labelled_documents(documents, labels, "toxic", sample_size)
    with staged(
        sample_df.withColumn("fold", F.pmod("draw", F.lit(n_folds)))
    ) as training_df:
        *fold_lexicons, lexicon = learn_lexicons(training_df, n_folds, max_terms)

        def compute_features(texts: Texts, fold: pa.Array) -> list[np.ndarray]:
            normalized = NormalizedWords(texts)
            categories = np.array(
                [
                    fold_lexicon.kinds(normalized.spellings)
                    for fold_lexicon in fold_lexicons
                ]
            )
            return list(
                extract_features(
                    normalized,
                    categories[
                        fold.to_numpy()[normalized.words.owners], normalized.codes
                    ],
                )
            )

        features_col = make_chunked_udf(compute_features, "array<double>")(
            F.make_valid_utf8("text"), "fold"
        ).alias("features")
        table = (
            training_df.select("draw", "fold", "label", features_col)
            .toArrow()
            .sort_by("draw")
        )

    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    fold_ids = table["fold"].to_numpy()
    is_toxic = table["label"].to_numpy()
    trees_by_fold = [
        BoostedTrees.fit(features[fold_ids != fold], is_toxic[fold_ids != fold])
        for fold in range(n_folds)
    ]
    margins = np.zeros(len(features))
    for fold, trees in enumerate(trees_by_fold):
        margins[fold_ids == fold] = trees.margins(features[fold_ids == fold])
    return ToxicityModel(
        lexicon, trees_by_fold, IsotonicCalibration.fit(margins, is_toxic)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and toxicity ``score``. The score depends only on the document's text."""
    return select_id_and_text(documents).select(
        "doc_id", model.score("text").alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    return documents.where(model.score(text_or_empty()) < threshold)


def extract_features(normalized: NormalizedWords, categories: np.ndarray) -> np.ndarray:
    """Return a row of ``FEATURES`` per text, given each word's category flags. Densities are per word, rates per byte."""
    words = normalized.words
    texts = normalized.words.texts
    category_masks = {
        category: categories & category.value > 0 for category in TermCategory
    }
    is_abusive = categories & (~TermCategory.SECOND_PERSON).value > 0
    is_obfuscated = normalized.disguised[normalized.codes]

    is_near_pronoun = np.zeros(len(words), bool)
    pronoun_idx = np.flatnonzero(category_masks[TermCategory.SECOND_PERSON])
    first_word = words.bounds[words.owners[pronoun_idx]]
    last_word = words.bounds[words.owners[pronoun_idx] + 1] - 1
    for offset in range(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1):
        is_near_pronoun[np.clip(pronoun_idx + offset, first_word, last_word)] = True

    def word_density(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.bounds) / np.maximum(words.counts, 1)

    def char_rate(characters: str) -> np.ndarray:
        return texts.count(characters.encode()) / np.maximum(np.diff(texts.bounds), 1)

    features = {
        "surely_toxic_words": segment_sums(
            category_masks[TermCategory.SURELY_TOXIC], words.bounds
        ),
        "likely_toxic_words": segment_sums(
            category_masks[TermCategory.LIKELY_TOXIC], words.bounds
        ),
        **{
            f"{category.name.lower()}_density": word_density(mask)
            for category, mask in category_masks.items()
        },
        "abuse_near_second_person_density": word_density(is_abusive & is_near_pronoun),
        "disguised_density": word_density(is_obfuscated),
        "disguised_abuse_density": word_density(is_obfuscated & is_abusive),
        "shouted_density": word_density(normalized.shouted[normalized.codes]),
        "capital_rate": char_rate(ascii_uppercase),
        "exclamation_rate": char_rate("!?"),
        "punctuation_rate": char_rate(punctuation),
    }
    return np.column_stack([features[name] for name in FEATURES])
