"""Test quality metrics against brute force, and the classifier on held-out texts. Low-quality texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from auditlake.llm.batches import Words
from auditlake.llm.labelled import PlattScaling, sample_labelled_documents, sigmoid
from auditlake.llm.quality import assess_quality, drop_low_quality, fit_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    labels,
    prose,
    make_texts,
    split_words,
)
from tests.support import multiset, physical_plan, values

CORPUS = [
    (doc_id, junk(doc_id) if doc_id % 4 == 0 else prose(doc_id, 30 + doc_id % 200))
    for doc_id in range(600)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (None, 1),
        (500, None),
        (1, 1),
    ]
    return fit_quality_model(
        make_documents_df(spark, CORPUS),
        labels(spark, "quality", label_rows),
        rows_per_task=250,
    )


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_and_heuristic_rules_match_reference(spark, model):
    rng = random.Random(1)
    repeated_words = [f"r{i}" for i in range(15)] * 2
    texts = [
        "".join(
            rng.choices(["a ", "b ", "é#\n", "\n", "<|> "], [9, 9, 1, 1, 1], k=size)
        )
        for size in range(100)
    ]
    texts += [
        " ".join(map(str, [*repeated_words, *range(n_unique)])) for n_unique in (69, 70)
    ] + [prose(1, 19), prose(1, 20)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    result_df = assess_quality(make_documents_df(spark, rows), model)
    assert values(result_df.drop("kept", "probability")) == multiset(
        *[(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )
    assert result_df.where(
        "kept AND base_failed OR NOT probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_drops_only_low_quality_held_out_documents_and_preserves_columns(spark, model):
    held_out_df = make_documents_df(spark, CORPUS[400:])
    filtered_df = drop_low_quality(held_out_df, model)
    assert values(filtered_df) == values(held_out_df.where("doc_id % 4 > 0"))
    assert (
        physical_plan(drop_low_quality(held_out_df, model)).count("ArrowEvalPython")
        == 1
    )


def test_margins_are_independent_of_batching(model):
    batch_margins = model.margins(Words(make_texts(EDGE_CASE_TEXTS)))
    assert list(batch_margins) == [
        model.margins(Words(make_texts([text])))[0] for text in EDGE_CASE_TEXTS
    ]


def test_only_heuristic_rules_apply_without_labels(spark):
    untrained_model = fit_quality_model(
        make_documents_df(spark, []), labels(spark, "quality", [])
    )
    result_df = assess_quality(
        make_documents_df(spark, [(1, junk(1)), (2, "short")]), untrained_model
    )
    assert values(result_df, "doc_id", "kept", "probability") == multiset(
        (1, True, 0.5), (2, False, 0.5)
    )
    assert (
        values(assess_quality(make_documents_df(spark, []), untrained_model))
        == multiset()
    )


def test_sample_is_bounded_and_deduplicated_by_text(spark):
    rows = [(doc_id, f"text {doc_id % 90}") for doc_id in range(200)]
    sample = values(
        sample_labelled_documents(
            make_documents_df(spark, rows),
            labels(spark, "quality", [(n, 1) for n in range(200)]),
            "quality",
            50,
        ),
        "text",
    )
    assert 30 < len(sample) <= 50 and set(sample.values()) == {1}


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(3, 4, 20_000)
    fitted = PlattScaling.fit(
        margins, rng.random(len(margins)) < sigmoid(0.5 * margins - 2)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((0.5, -2), rel=0.05)
