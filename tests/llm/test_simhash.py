"""Test SimHash fingerprints, near-duplicate edges and groups against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from auditlake.llm import hamming
from auditlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from auditlake.operators.components import component_roots
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose, split_words
from tests.support import multiset, values


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=2):
    """Return, for each fingerprint, the indices of all fingerprints in its connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency, labels = np.bitwise_count(
        fingerprints[:, None] ^ fingerprints
    ) <= max_distance, np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels[min_labels]
    return [np.flatnonzero(labels == label) for label in labels]


def generate_near_duplicates():
    rng = random.Random(5)
    for doc_index in range(6):
        words = split_words(prose(100 + doc_index, 700))
        for revision in range(12):
            words[rng.randrange(len(words))] = f"edit{revision}"
            yield rng.randrange(100, 10**6), " ".join(words)


def generate_fingerprints(seed):
    """Generate a dense cluster of fingerprints, a long chain of similar ones, and unrelated random ones."""
    rng = random.Random(seed)
    center, current, noisy_bits = (
        rng.getrandbits(64),
        rng.getrandbits(64),
        rng.sample(range(64), 24),
    )
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randrange(9)))
        for _ in range(1500)
    }
    chain = {
        current := current
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        for _ in range(300)
    }
    return np.array(
        [*cluster | chain | {rng.getrandbits(64) for _ in range(300)}], np.uint64
    )


ROWS = [*generate_near_duplicates(), *EDGE_CASE_ROWS]


def expected_groups():
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    member_ids = [
        [ROWS[i][0] for i in group if ROWS[i][0] is not None]
        for group in reference_components(fingerprints)
    ]
    return [
        (doc_id, fp, min(group, default=None))
        for (doc_id, _), fp, group in zip(ROWS, fingerprints, member_ids)
    ]


def test_groups_match_brute_force(spark):
    expected = expected_groups()
    actual = near_duplicate_groups(make_documents_df(spark, ROWS)).collect()
    assert Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == Counter(expected)
    assert (
        len({group_id for _, _, group_id in expected})
        < len({fp for _, fp, _ in expected}) - 20
    )


def test_keeps_one_unmodified_row_per_group(spark):
    input_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    rows = values(deduplicated_df)
    assert rows <= values(input_df)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        {group_id for _, _, group_id in expected_groups()}
    )


def test_empty_input_returns_no_rows(spark):
    assert values(near_duplicate_groups(make_documents_df(spark, []))) == multiset()


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_close_pairs_in_large_bucket_match_brute_force(max_distance):
    fingerprints = generate_fingerprints(max_distance)
    batches = hamming.find_close_pairs(
        fingerprints, np.zeros(len(fingerprints), int), max_distance
    )
    expected = np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )
    assert {frozenset(pair) for batch in batches for pair in batch.T.tolist()} == set(
        map(frozenset, expected.tolist())
    )


def test_pivot_lower_bounds_prune_nearly_all_distant_pairs():
    fingerprints = generate_fingerprints(1)[:500]
    table = hamming.build_pivot_table(fingerprints)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    lower_bounds = np.abs(table[:, None] - table).max(axis=2)
    assert (lower_bounds <= distances).all()
    assert (lower_bounds[distances > 2] <= 2).mean() < 0.01


def test_distributed_edges_yield_same_components_as_brute_force(spark):
    fingerprints = generate_fingerprints(7)
    signed = fingerprints.view(np.int64)
    edges_df = hamming.find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), 2
    )
    expected = [
        (fp, signed[group].min())
        for fp, group in zip(signed, reference_components(fingerprints))
    ]
    assert values(component_roots(edges_df)) == Counter(
        pair for pair in expected if pair[0] != pair[1]
    )
