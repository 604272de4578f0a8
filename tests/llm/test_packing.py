"""Test minimum bin slack packing against brute force, and packed sequences against their source documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from auditlake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    minimum_slack_plan,
    pack,
)
from auditlake.llm.tokens import ID_TYPE
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import multiset, values


def validate_and_group_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_rows in sequences.values():
        *offsets, end = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and end <= capacity
    return sequences


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(1)
    for _ in range(300):
        available = {
            length: rng.randint(1, 5) for length in sorted(rng.sample(range(1, 61), 4))
        }
        totals = (
            np.dot(list(available), counts)
            for counts in product(*(range(n + 1) for n in available.values()))
        )
        selected = solve_subset_sum(available, 60)
        assert selected <= Counter(available)
        assert sum(selected.elements()) == max(total for total in totals if total <= 60)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    plan = list(
        minimum_slack_plan(
            {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}, 100
        )
    )
    assert len(plan) == 2 and sum(pattern.repeats for pattern in plan) == 9 * 10**9


def test_packs_each_token_once_and_splits_only_long_documents(
    spark, tokenizer, plain_ids
):
    rows = [*EDGE_CASE_ROWS, *((100 + i, prose(i, i)) for i in range(150))]
    capacity = 256
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(plain_ids(text), ID_TYPE)
        chunks = np.split(
            token_ids,
            range((len(token_ids) - 1) % capacity + 1, len(token_ids), capacity),
        )
        starts = accumulate(map(len, chunks), initial=0)
        expected.update(
            (doc_id, i, start, len(chunk), chunk.tobytes())
            for i, (chunk, start) in enumerate(zip(chunks, starts))
        )

    packed_df = pack(
        tokenize_and_split(make_documents_df(spark, rows), tokenizer, capacity),
        capacity,
    )
    assert values(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    sequences = validate_and_group_sequences(packed_df.collect(), capacity)
    assert (
        len(sequences)
        <= math.ceil(sum(chunk[3] for chunk in expected.elements()) / capacity) + 2
    )
    assembled = {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        seq_id: (b"".join(r.ids for r in seq), [r.doc_id for r in seq])
        for seq_id, seq in sequences.items()
    }


def test_packing_is_deterministic_across_partitionings_with_skew_and_column_collisions(
    spark,
):
    colliding_columns = [
        f"id % 9000 AS {name}"
        for name in ("piece", "rank", "bucket", "order", "offset", "places")
    ]
    chunks_df = spark.range(10_000).selectExpr(
        "IF(id % 3 = 0, 7, 1 + id % 50) AS length", *colliding_columns
    )
    single_partition_df, multi_partition_df = (
        pack(chunks_df.repartition(partitions), 64) for partitions in (1, 5)
    )
    validate_and_group_sequences(single_partition_df.collect(), 64)
    assert values(single_partition_df) == values(multi_partition_df)
    assert values(single_partition_df.drop("sequence_id", "offset")) == values(
        chunks_df.drop("offset")
    )


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert (
        values(pack(tokenize_and_split(make_documents_df(spark, []), tokenizer)))
        == multiset()
    )


def test_rejects_chunks_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack(spark.sql("SELECT explode(array(0, 1, 8, 9, NULL)) AS length"), 8)


def test_preserves_unhashable_columns(spark):
    chunks_df = spark.sql(
        "SELECT 4 AS length, map('id', id) AS tags, parse_json(string(id)) AS raw FROM range(4)"
    )
    packed_df = pack(chunks_df, 8)
    assert values(packed_df, "sequence_id", "offset") == multiset(
        (0, 0), (0, 4), (1, 0), (1, 4)
    )
    assert values(packed_df.selectExpr("tags.id", "int(raw)")) == multiset(
        *zip(range(4), range(4))
    )
