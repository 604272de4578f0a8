"""Test substring deduplication and its count-min sketch against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from auditlake.llm.batches import mix_bits
from auditlake.llm.count_min import KEYS_PER_BLOCK, build_frequent_keys_sketch
from auditlake.llm.substrings import find_duplicate_substrings, remove_repeats
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    split_words,
)
from tests.support import multiset, values


def brute_force(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(text):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), " ".join(
            remaining_words
        )


def run_substring_dedup(spark, rows, **kwargs):
    result = find_duplicate_substrings(
        make_documents_df(spark, rows), **kwargs
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    )


def generate_overlapping_documents(seed):
    """Generate documents that mix random words with roughly window-sized excerpts from a few shared passages."""
    rng = random.Random(seed)
    passages = [split_words(prose(i, 140)) for i in range(4)]
    for doc_id in rng.sample(range(1000), 120):
        words = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(60)
            words += split_words(prose(rng.random(), rng.randrange(30)))
            words += rng.choice(passages)[start:][: rng.randint(45, 70)]
        yield doc_id, rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize(
    "sketch_blocks", [None, 1], ids=["sized from the data", "saturated"]
)
def test_removes_exactly_the_ngrams_seen_in_lower_doc_ids(spark, sketch_blocks):
    rows = [*generate_overlapping_documents(1), *EDGE_CASE_ROWS]
    assert run_substring_dedup(spark, rows, sketch_blocks=sketch_blocks) == Counter(
        brute_force(rows, 50)
    )


@pytest.mark.parametrize("window", [1, 7])
def test_handles_texts_with_few_distinct_words(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    assert run_substring_dedup(spark, rows, window=window) == Counter(
        brute_force(rows, window)
    )


def test_handles_texts_with_more_ngrams_than_batch_size(spark):
    long_text = prose(1, 130_000)
    repetitive_text = f"{prose(2, 70)} " * 1600
    rows = [
        (1, long_text),
        (2, f"{long_text[:400_000]} in between {long_text[400_000:]}"),
        (3, repetitive_text),
        (4, f"first {repetitive_text} last"),
    ]
    assert run_substring_dedup(spark, rows) == Counter(brute_force(rows, 50))


def test_preserves_columns_and_whitespace(spark):
    passage = " ".join(split_words(prose(1, 50)))
    rows = [
        (1, f" {passage} "),
        (2, f"Before\n\n{passage}\nand\tafter"),
        (3, passage),
        (4, None),
        (None, passage),
    ]
    input_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeats(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert values(
        deduplicated_df, "doc_id", "text", "n_chars", *CLASHING_COLUMNS
    ) == multiset(
        *[
            (*row, *["mine"] * len(CLASHING_COLUMNS))
            for row in [
                (*rows[0], len(passage) + 2),
                (2, "Before\n\nand\tafter", 17),
                (3, "", 0),
                (4, None, None),
                (*rows[4], len(passage)),
            ]
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == multiset()


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix_bits(np.arange(400_000, dtype=np.uint64)).view(np.int64)
    key_arrays = [*keys.reshape(100, -1), keys[:1000], *[keys[:1]] * 300]
    keys_df = spark.createDataFrame(pa.table({"keys": key_arrays})).repartition(5)
    sketch = build_frequent_keys_sketch(keys_df, "keys", len(keys) // KEYS_PER_BLOCK)
    probe_df = spark.createDataFrame(
        pa.table({"key": keys, "number": np.arange(len(keys))})
    )
    matched_indices = set(values(sketch.filter(probe_df, "key"), "number"))
    assert matched_indices >= set(range(1000))
    assert len(matched_indices) < 1000 + 0.01 * len(keys)
