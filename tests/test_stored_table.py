"""Tests for failed, interrupted and retried writes, and for data file layout."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from auditlake import DataFolder, Warehouse
from auditlake.loads.append import validate_and_append
from auditlake.loads.merge import CURRENT_ANSWERS, replace_answers
from auditlake.schemas import (
    DETAILS,
    HEADERS,
    PROGRAMS,
    STRICT_HEADERS,
    SUMMARY,
    TRACERS,
)
from auditlake.warehouse import table as stored_tables
from auditlake.warehouse import upkeep
from auditlake.warehouse.constraints import NullValuesError, with_defaults
from auditlake.warehouse.table import StoredTable
from tests.support import (
    SimulatedCrash,
    utc_time,
    multiset,
    configured,
    list_data_files,
    make_df,
    local_path,
    physical_plan,
    rows_scanned,
    stop_at,
    values,
)

CLOCK = utc_time("2024-01-30 12:00")
TINY_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def make_headers_df(spark, dates_by_id: dict[int, str]):
    return make_df(
        spark,
        HEADERS,
        [
            {"observation_id": n, "observation_date": day}
            for n, day in dates_by_id.items()
        ],
    )


def ids(table):
    return values(table.rows(), "observation_id")


def group_files_by_partition(table):
    files_by_partition = defaultdict(list)
    for uri in values(
        table.spark.table(table.name).select("_metadata.file_path"), "file_path"
    ):
        files_by_partition[local_path(uri).parent.name.partition("=")[2]].append(
            local_path(uri)
        )
    return files_by_partition


@pytest.fixture
def in_another_process(monkeypatch):
    """Return a function that simulates a new process by resetting write tracking and reopening the warehouse."""

    def reopen(warehouse):
        monkeypatch.setattr(stored_tables, "_written_here", {})
        return warehouse.reopened()

    return reopen


def test_append_fills_missing_columns_with_defaults(spark, warehouse):
    programs = warehouse.table(PROGRAMS)
    programs.append(spark.sql("SELECT 'Lab' AS program_name, 1 AS program_id"))
    assert values(
        programs.rows(), "program_id", "is_active", "environment"
    ) == multiset((1, True, "production"))
    assert programs.rows().where("created_at = last_updated").count() == 1


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    programs = warehouse.table(PROGRAMS)
    with pytest.raises(NullValuesError, match=r"is_active \(1\)"):
        programs.append(make_df(spark, PROGRAMS, [{}, {"is_active": None}]))
    assert programs.rows().isEmpty()
    assert programs.folder.names() == ["empty"]


def test_strict_table_append_is_atomic(spark, warehouse):
    strict_table = warehouse.table(STRICT_HEADERS)
    accepted_report = validate_and_append(
        make_df(spark, STRICT_HEADERS, [{"department": ""}]), strict_table
    )
    rejected_report = validate_and_append(
        make_df(spark, STRICT_HEADERS, [{}, {"department": None}]), strict_table
    )
    assert set(values(accepted_report, "write_accepted")) == {True}
    assert values(rejected_report.where("null_rows > 0")) == multiset(
        ("department", 1, 2, False)
    )
    assert values(strict_table.rows(), "department") == multiset("")


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    table = warehouse.table(HEADERS)
    table.append(
        make_headers_df(spark, {1: "2024-01-01", 2: "2024-01-02", 3: "2024-01-03"})
    )
    untouched_files = group_files_by_partition(table)["2024-01-03"]
    table.replace(
        make_headers_df(spark, {4: "2024-01-01"}), {"2024-01-01", "2024-01-02"}
    )
    assert ids(table) == multiset(3, 4)
    assert table.partitions() == ["2024-01-01", "2024-01-03"]
    assert group_files_by_partition(table)["2024-01-03"] == untouched_files
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        table.replace(make_headers_df(spark, {5: "2024-01-03"}), {"2024-01-01"})


def test_retention_preserves_files_appended_by_another_process(
    spark, warehouse, in_another_process
):
    table = warehouse.table(HEADERS)
    table.append(make_headers_df(spark, {1: "2020-01-01"}))
    own_files = list_data_files(table)
    in_another_process(warehouse).table(HEADERS).append(
        make_headers_df(spark, {2: "2020-01-01"})
    )
    table.append(make_headers_df(spark, {3: "2024-01-29"}))
    all_files = list_data_files(table)
    upkeep.drop_expired_partitions(table, 7, CLOCK)
    assert ids(table) == multiset(3)
    assert len(all_files) == 3 and list_data_files(table) == all_files - own_files


@pytest.mark.parametrize("spec", [HEADERS, DETAILS], ids=["partitioned", "plain"])
def test_append_commits_in_one_statement_without_moving_files(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.append(make_headers_df(spark, {1: "2024-01-01"}))
    draft = table.draft(make_headers_df(spark, {2: "2024-01-01", 3: "2024-01-02"}))
    written_files = list_data_files(table)
    assert ids(table) == multiset(1)
    with stop_at(StoredTable, "_alter", 2), pytest.raises(SimulatedCrash):
        table.commit_append(draft)
    assert ids(table) == multiset(1, 2, 3)
    assert (
        set(sum(group_files_by_partition(table).values(), []))
        == written_files
        == list_data_files(table)
    )


def test_append_is_idempotent_with_special_characters_in_load_name(spark, warehouse):
    table = warehouse.table(DETAILS)
    for observation_id in (1, 2, 1):
        table.append(
            make_df(spark, DETAILS, [{"observation_id": observation_id}]),
            f"ticket#{observation_id}",
        )
    assert ids(table) == multiset(1, 2)


def test_rejects_existing_database_name_at_different_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already lies at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.settings)


def test_range_read_requires_bound_and_prunes_partitions(spark, warehouse):
    table = warehouse.table(HEADERS)
    times = [
        "2024-01-01 23:59:59",
        "2024-01-02 05:59:59.999999",
        "2024-01-02 06:00",
        "2024-01-03 18:00",
    ]
    table.append(make_headers_df(spark, dict(enumerate([*times, "2024-01-04"]))))
    files_by_partition = group_files_by_partition(table)
    for path in files_by_partition["2024-01-01"] + files_by_partition["2024-01-04"]:
        path.write_bytes(b"deliberately corrupted for the test")
    assert values(
        table.between(utc_time(times[2]), utc_time(times[3])), "observation_id"
    ) == multiset(2)
    assert values(
        table.between(utc_time("2024-01-02"), utc_time("2024-01-04")), "observation_id"
    ) == multiset(1, 2, 3)
    with pytest.raises(ValueError, match="needs a start or an end"):
        table.between()


def test_retention_deletes_expired_partitions_written_by_current_run(spark, warehouse):
    table = warehouse.table(HEADERS)
    table.append(
        make_headers_df(
            spark, {1: "2024-01-22 23:59:59", 2: "2024-01-23", 3: "2030-01-01"}
        )
    )
    files_before = group_files_by_partition(table)
    assert upkeep.drop_expired_partitions(table, 7, CLOCK) == ["2024-01-22"]
    assert upkeep.drop_expired_partitions(table, 7, CLOCK) == []
    assert not files_before.pop("2024-01-22")[0].parent.exists()
    assert group_files_by_partition(table) == files_before
    for retention_days in (0, 366):
        with pytest.raises(ValueError):
            upkeep.drop_expired_partitions(table, retention_days, CLOCK)


def test_retention_lists_but_does_not_delete_files_from_previous_run(
    spark, warehouse, in_another_process
):
    warehouse.table(HEADERS).append(
        make_headers_df(spark, {1: "2020-01-01", 2: "2024-01-29"})
    )
    (old_file,) = group_files_by_partition(warehouse.table(HEADERS))["2020-01-01"]
    reopened_warehouse = in_another_process(warehouse)
    assert values(
        upkeep.apply_retention(reopened_warehouse, 7, CLOCK, free_storage=True)
    ) == multiset((HEADERS.name, "production", 2, 1, 2))
    assert ids(reopened_warehouse.table(HEADERS)) == multiset(2)
    assert old_file.exists()
    assert list(map(local_path, reopened_warehouse.retired_folders())) == [
        old_file.parent
    ]
    with pytest.raises(PermissionError):
        reopened_warehouse.folder.remove()


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, warehouse):
    table = warehouse.table(HEADERS)
    rows = [{}, {}, {}, {"department": ""}, {"observation_date": "2024-01-05"}]
    table.append(make_df(spark, HEADERS, rows))
    untouched_files = group_files_by_partition(table)["2024-01-05"]
    assert values(upkeep.deduplicate_table(table)) == multiset(
        (HEADERS.name, "production", 5, 3, 1, 3)
    )
    assert values(upkeep.deduplicate_table(table)) == multiset(
        (HEADERS.name, "production", 3, 3, 0, 1)
    )
    assert group_files_by_partition(table)["2024-01-05"] == untouched_files


def test_deduplication_avoids_map_side_aggregation(spark, warehouse):
    table = warehouse.table(DETAILS)
    table.append(make_df(spark, DETAILS, [{"observation_id": n} for n in (1, 1, 2)]))
    with patch.object(upkeep, "staged", wraps=upkeep.staged) as staged_spy:
        upkeep.deduplicate_table(table)
    after_shuffle, before_shuffle = physical_plan(staged_spy.call_args.args[0]).split(
        "Exchange"
    )
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_deduplication_handles_nulls_blanks_and_skew(spark, warehouse, tiny_shares):
    table = warehouse.table(DETAILS)
    assert values(upkeep.deduplicate_table(table)) == multiset()
    texts = [None] * 5_000 + ["", "", " ", "a", "A"]
    table.append(
        make_df(
            spark,
            DETAILS,
            [{"question_response": text} for text in texts]
            + [{"environment": "testing"}],
        )
    )
    report = values(upkeep.deduplicate_table(table).drop("table_name"))
    assert report == multiset(
        ("production", 5_005, 5, 2, 5_000), ("testing", 1, 1, 0, 1)
    )
    assert values(table.rows(), "question_response") == multiset(
        None, None, "", " ", "a", "A"
    )


def test_deduplication_ignores_lineage_columns(spark, traced_warehouse):
    table = traced_warehouse.table(DETAILS)
    table.append(
        spark.sql("SELECT 1 AS observation_id, explode(array(8, 7)) AS response_id")
    )
    upkeep.deduplicate_table(table)
    assert values(table.rows(), "observation_id", "response_id") == multiset((1, 7))


def test_answers_are_purged_only_when_all_their_headers_have_expired(spark, warehouse):
    details = warehouse.table(DETAILS)
    details.append(
        make_df(spark, DETAILS, [{"observation_id": n} for n in (1, 1, 2, 3, None)])
    )
    headers_df = make_headers_df(spark, {1: "2020-01-01", 2: "2020-01-01"}).union(
        make_headers_df(spark, {2: "2024-01-23"})
    )
    first_report, second_report = (
        upkeep.purge_expired_answers(details, headers_df, 7, CLOCK) for _ in range(2)
    )
    assert ids(details) == multiset(2, 3, None)
    assert values(first_report) - values(second_report) == multiset(
        ("production", "purged", 2, 1, 0)
    )


def test_purge_rewrites_only_loads_with_expired_answers_and_rerun_is_noop(
    spark, warehouse
):
    details = warehouse.table(DETAILS)
    headers_df = make_headers_df(spark, {1: "2020-01-01", 3: "2024-01-29"})
    details.append(make_df(spark, DETAILS, [{"observation_id": 3}]))
    recent_files = list_data_files(details)
    details.append(
        make_df(spark, DETAILS, [{"observation_id": 1}, {"observation_id": 2}])
    )
    upkeep.purge_expired_answers(details, headers_df, 7, CLOCK)
    assert ids(details) == multiset(2, 3) and recent_files < set(
        group_files_by_partition(details)[""]
    )
    with stop_at(StoredTable, "draft"):
        upkeep.purge_expired_answers(details, headers_df, 7, CLOCK)


def test_files_are_sorted_by_clustering_columns(spark, warehouse, awkward_dir):
    table = warehouse.table(HEADERS)
    table.append(DataFolder(spark, awkward_dir).read(HEADERS))
    for path in sum(group_files_by_partition(table).values(), []):
        keys = [
            (row["site_id"] or 0, row["observation_id"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert keys == sorted(keys)


def test_clustered_write_range_partitions_files_by_key(spark, warehouse, large_dir):
    table = warehouse.table(TRACERS)
    with configured(spark, TINY_PARTITION_SETTINGS):
        upkeep.write_clustered(table, DataFolder(spark, large_dir).read(TRACERS))
    rows_per_file = [
        pq.read_table(local_path(uri)).to_pylist() for uri in table.rows().inputFiles()
    ]
    keys_per_file = sorted(
        [(row["site_id"], row["program_id"]) for row in rows] for rows in rows_per_file
    )
    assert len(keys_per_file) > 1 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )


@pytest.mark.parametrize("by_range", [False, True])
def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, by_range):
    table = warehouse.table(HEADERS)
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "1 AS tracer_id",
        "1 AS observation_id",
        "md5(string(id)) AS observation_title",
        "timestamp_seconds(0) AS observation_date",
        "timestamp_seconds(0) AS last_updated",
    )
    with configured(spark, TINY_PARTITION_SETTINGS):
        table.commit_append(table.draft(skewed_df, by_range=by_range))
    assert len(group_files_by_partition(table)["1970-01-01"]) >= 4


def test_id_lookup_prunes_unrelated_partitions(spark, warehouse):
    table = warehouse.table(CURRENT_ANSWERS)
    table.append(
        make_df(
            spark,
            DETAILS,
            [{"observation_id": n} for n in (None, 1, 1, 2, -1, 2**14, 2**63 - 1)],
        )
    )
    for path in group_files_by_partition(table)["1"]:
        path.write_bytes(b"deliberately corrupted for the test")
    lookup_keys_df = make_df(
        spark, DETAILS, [{"observation_id": n} for n in (1, 1, -1, 7)]
    )
    assert values(table.matching(lookup_keys_df), "observation_id") == multiset(
        1, 1, -1
    )


def test_small_batch_has_bounded_read_and_write_amplification_with_dense_ids(
    spark, warehouse
):
    table = warehouse.table(CURRENT_ANSWERS)
    table.append(
        spark.range(400_000).selectExpr("id AS observation_id", "1 AS question_id")
    )
    batch_df = spark.range(398_000, 401_000).selectExpr(
        "id AS observation_id", "2 AS question_id", "1 AS response_id"
    )
    batch_df = with_defaults(batch_df, CURRENT_ANSWERS, "production")
    assert rows_scanned(table.matching(batch_df)) < 20_000

    files_before = list_data_files(table)
    replace_answers(batch_df, warehouse)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(table) - files_before
        )
        < 20_000
    )
    assert values(table.rows().groupBy("question_id").count()) == multiset(
        (1, 398_000), (2, 3000)
    )


def test_id_lookup_uses_data_skipping_within_partition(spark, warehouse):
    table = warehouse.table(CURRENT_ANSWERS)
    table.append(
        spark.range(400_000).selectExpr(
            "shiftleft(id % 40, 24) + id div 40 AS observation_id"
        )
    )
    matched_df = table.matching(
        spark.range(100).selectExpr("shiftleft(7, 24) + id AS observation_id")
    )
    assert table.partitions() == ["0"] and matched_df.count() == 100
    assert rows_scanned(matched_df) <= 40_000
