"""Held-out evaluation and component tests for the toxicity model. All abusive text is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from auditlake.llm.boosting import BoostedTrees
from auditlake.llm.labelled import IsotonicCalibration
from auditlake.llm.lexicon import Lexicon, NormalizedWords
from auditlake.llm.toxicity import (
    FEATURES,
    extract_features,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    abusive,
    make_documents_df,
    labels,
    prose,
    make_texts,
)
from tests.support import multiset, values

CORPUS = [
    (doc_id, (abusive if doc_id % 7 == 0 else prose)(doc_id, 40 + doc_id % 150))
    for doc_id in range(900)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(600)] + [
        (None, 1),
        (700, None),
        (7, 1),
        (-1, 0),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, [*CORPUS, (-1, None)]),
        labels(spark, "toxic", label_rows),
    )


def features_of(texts):
    normalized = NormalizedWords(make_texts(texts))
    return extract_features(
        normalized, Lexicon.with_learned().kinds(normalized.spellings)[normalized.codes]
    )


def test_drops_only_toxic_held_out_documents(spark, model):
    held_out_df = make_documents_df(spark, CORPUS[600:])
    assert values(drop_toxic(held_out_df, model)) == values(
        held_out_df.where("doc_id % 7 > 0")
    )


def test_edge_cases_score_low_and_empty_input_returns_no_rows(spark, model):
    invalid_utf8_df = spark.sql("SELECT 99L AS doc_id, string(X'61FF20C3') AS text")
    scores_df = score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS).unionByName(
            invalid_utf8_df, allowMissingColumns=True
        ),
        model,
    )
    assert values(scores_df.where("score BETWEEN 0 AND 0.1"), "doc_id") == multiset(
        99, *[doc_id for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert values(score_toxicity(make_documents_df(spark, []), model)) == multiset()


def test_model_fitted_without_labels_scores_zero(spark):
    empty_model = fit_toxicity_model(
        make_documents_df(spark, []), labels(spark, "toxic", [])
    )
    assert set(
        values(
            score_toxicity(make_documents_df(spark, CORPUS[:20]), empty_model), "score"
        )
    ) == {0}


def test_normalizes_and_flags_obfuscated_words():
    normalized = NormalizedWords(
        make_texts(
            ['1d10t id!ot, i.d.i.o.t "IDIOT!!" idiiiiot $cum### looser ÉCOLE 2015']
        )
    )
    assert normalized.spellings.to_pylist()[:-1] == ["idiot"] * 5 + [
        "scum",
        "looser",
        "école",
    ]
    assert list(normalized.disguised) == [
        True,
        True,
        True,
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_features_are_computed_per_document():
    text = "YOU are an 1diot! and so on and on and on what trash"
    features = dict(zip(FEATURES, features_of([text, "you"])[0]))
    assert {name: value for name, value in features.items() if value} == pytest.approx(
        {
            "insult_density": 2 / 13,
            **dict.fromkeys(
                [
                    "second_person_density",
                    "abuse_near_second_person_density",
                    "shouted_density",
                ],
                1 / 13,
            ),
            **dict.fromkeys(["disguised_density", "disguised_abuse_density"], 1 / 13),
            **dict.fromkeys(["exclamation_rate", "punctuation_rate"], 1 / len(text)),
            "capital_rate": 3 / len(text),
        }
    )
    assert np.array_equal(
        features_of(EDGE_CASE_TEXTS),
        np.vstack([features_of([doc]) for doc in EDGE_CASE_TEXTS]),
    )


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(1).random((6000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = BoostedTrees.fit(features[:4000], targets[:4000])
    assert ((trees.margins(features[4000:]) > 0) == targets[4000:]).mean() > 0.97


def test_isotonic_calibration_matches_optimal_monotonic_fit():
    rng = np.random.default_rng(2)
    margins = rng.integers(15, size=80).astype(float)
    toxic = rng.random(80) < margins / 15
    thresholds = np.unique(margins)
    expected = [
        max(
            min(
                toxic[(low <= margins) & (margins <= high)].mean()
                for high in thresholds[n:]
            )
            for low in thresholds[: n + 1]
        )
        for n in range(len(thresholds))
    ]
    assert IsotonicCalibration.fit(margins, toxic)(thresholds) == pytest.approx(
        expected
    )
