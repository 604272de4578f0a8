"""Tests for merging answers across many blocks, with the latest fetches broadcast or, when too large, shuffled."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from auditlake.loads import merge
from tests.support import (
    multiset,
    bytes_shuffled,
    configured,
    make_df,
    local_path,
    physical_plan,
    values,
)

BLOCK = 1 << 14
BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "10m"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
parametrize_join_strategy = pytest.mark.parametrize(
    "settings", [BROADCAST, NO_BROADCAST], ids=["broadcast", "shuffled"]
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(merge.CURRENT_ANSWERS)


@pytest.fixture
def no_file_is_small(monkeypatch):
    monkeypatch.setattr(merge, "_SMALL_FILE_BYTES", 0)


def make_answers_df(spark, *rows):
    columns = (
        "observation_id",
        "question_id",
        "fetched_at",
        "response_id",
        "environment",
    )
    return make_df(
        spark, merge.CURRENT_ANSWERS, [dict(zip(columns, row)) for row in rows]
    )


def make_one_answer_per_block(spark, offset=0):
    return make_answers_df(
        spark, *[(block * BLOCK + offset, 1, "2024-01-05", 1) for block in range(8)]
    )


def get_row_file_paths(table):
    return [
        local_path(uri)
        for uri in values(table.rows().select("_metadata.file_path"), "file_path")
    ]


@parametrize_join_strategy
def test_merge_handles_nulls_duplicates_and_stale_fetches(
    spark, warehouse, table, no_file_is_small, settings
):
    unchanged = [
        (None, 1),
        (None, 1),
        (5, None),
        (5, None),
        (1, 7, None, None, "testing"),
        (2, 7, "2024-01-09", 9),
    ]
    table.append(make_answers_df(spark, *unchanged, (1, 2), (1, 2), (BLOCK, 2)))
    latest = [
        (1, None, "2024-01-05", 4),
        (1, None, "2024-01-05", 4),
        (1, 3, "2024-01-05", 4),
    ]
    ignored = [
        (1, 8, "2024-01-05", 3),
        (1, 8, "2024-01-04", 5),
        (2, 8, "2024-01-05", 4),
        (None, 8, "2024-01-05", 4),
    ]
    expected = multiset(
        *[row[:2] for row in unchanged],
        (1, None),
        (1, 3),
        *[(block * BLOCK, 1) for block in range(8)],
    )
    with configured(spark, settings):
        for _ in range(2):
            merge.replace_answers(
                make_answers_df(spark, *latest, *ignored).union(
                    make_one_answer_per_block(spark)
                ),
                warehouse,
            )
            assert values(table.rows(), "observation_id", "question_id") == expected


@parametrize_join_strategy
def test_merge_into_empty_table_handles_empty_batch_and_initial_load(
    spark, warehouse, table, settings
):
    with configured(spark, settings):
        merge.replace_answers(make_answers_df(spark), warehouse)
        assert table.version == 0
        merge.replace_answers(make_one_answer_per_block(spark), warehouse)
    assert values(table.rows()) == values(make_one_answer_per_block(spark))


@pytest.mark.parametrize(
    ("settings", "shuffles"),
    [(BROADCAST, 0), (NO_BROADCAST, 1)],
    ids=["broadcast", "shuffled"],
)
def test_write_adds_no_shuffle_of_existing_rows(
    spark, warehouse, table, no_file_is_small, settings, shuffles
):
    table.append(
        spark.range(0, 8 * BLOCK, 4).selectExpr(
            "id AS observation_id", "md5(string(id)) AS multiple_choices"
        )
    )
    full_shuffle_bytes = bytes_shuffled(table.rows().repartition("observation_id"))

    def check_plan_and_observe(df, *args):
        assert physical_plan(df).count("Sort [") == 1 + shuffles
        assert bytes_shuffled(df) < (shuffles + 0.3) * full_shuffle_bytes
        return original_observe(df, *args)

    original_observe = type(table.rows()).observe
    with configured(spark, settings), patch.object(
        type(table.rows()), "observe", autospec=True
    ) as mock_observe:
        mock_observe.side_effect = check_plan_and_observe
        merge.replace_answers(make_one_answer_per_block(spark), warehouse)
    mock_observe.assert_called_once()


@pytest.mark.parametrize(
    ("hot", "remaining"), [(BLOCK, 1), (BLOCK + 1, 20_000)], ids=["replaced", "kept"]
)
def test_skewed_observation_is_split_across_tasks(
    spark, warehouse, table, tiny_shares, hot, remaining
):
    table.append(
        spark.range(20_000).select(
            F.lit(hot).alias("observation_id"), F.col("id").alias("question_id")
        )
    )
    with configured(spark, NO_BROADCAST):
        merge.replace_answers(make_one_answer_per_block(spark), warehouse)
    assert values(table.rows(), "observation_id")[hot] == remaining
    for path in get_row_file_paths(table):
        ids = pq.ParquetFile(path).read()["observation_id"].to_pylist()
        assert len(ids) < 1_500 and ids == sorted(ids)


def test_merge_rewrites_one_file_per_task_and_preserves_session_settings(
    spark, warehouse, table, no_file_is_small
):
    table.append(make_one_answer_per_block(spark, offset=1))
    packing_settings = {"spark.sql.files.openCostInBytes": "1"}
    with configured(spark, BROADCAST | packing_settings):
        merge.replace_answers(make_one_answer_per_block(spark), warehouse)
        assert {
            key: spark.conf.get(key) for key in packing_settings
        } == packing_settings
    retained_df = table.rows().where(F.col("observation_id") % BLOCK == 1)
    rows_per_task = Counter(
        name.split("-")[1]
        for name in values(
            retained_df.select("_metadata.file_name"), "file_name"
        ).elements()
    )
    assert list(rows_per_task.values()) == [1] * 8


def test_repeated_merges_do_not_accumulate_small_files(spark, warehouse, table):
    for offset in range(3):
        merge.replace_answers(make_one_answer_per_block(spark, offset), warehouse)
    assert table.rows().count() == 24 and len(get_row_file_paths(table)) == 8
