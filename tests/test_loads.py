"""Tests for rejected, repeated, interrupted and out-of-order loads."""

from __future__ import annotations

from datetime import date

import pytest

from auditlake import DataFolder, StoredAudits
from auditlake.loads import merge
from auditlake.loads.append import append_responses
from auditlake.loads.audit import LOAD_AUDIT
from auditlake.loads.backfill import backfill, stored_totals
from auditlake.loads.daily_rollup import (
    COUNTED_HEADERS,
    DAILY_COUNTS,
    refresh_daily_counts,
)
from auditlake.loads.feeds import run_feeds
from auditlake.loads.snapshot import apply_snapshots
from auditlake.plans.statements import get_plan_sql
from auditlake.schemas import (
    CONFIG_DOCUMENTS,
    DETAILS,
    HEADERS,
    PROGRAMS,
    SUMMARY,
    TRACERS,
)
from auditlake.sources.envelopes import SNAPSHOT, WINDOW
from tests.support import (
    assert_same_as_sql,
    utc_time,
    multiset,
    list_data_files,
    create_duckdb_connection,
    make_df,
    header,
    values,
)


def make_window_response(response_id: int, headers, details, **columns) -> dict:
    return {
        "response_id": response_id,
        "body": {HEADERS.name: headers, DETAILS.name: details},
        **columns,
    }


def make_snapshot_responses(spark, sites_by_snapshot: list[tuple[int, list]]):
    rows = [
        {
            "response_id": response_id,
            "snapshot_id": snapshot_id,
            "body": {
                SUMMARY.name: [{"site_id": site, "program_id": 1} for site in sites]
            },
        }
        for response_id, (snapshot_id, sites) in enumerate(sites_by_snapshot)
    ]
    return make_df(spark, SNAPSHOT.responses, rows)


def test_response_with_invalid_record_is_excluded_from_both_tables(spark, warehouse):
    responses = [
        make_window_response(
            1, [header(1)], [{"observation_id": 1}, {"observation_id": 1}]
        ),
        make_window_response(
            2, [header(2)], [{"observation_id": 2}, {"numerator": 0.5}]
        ),
        make_window_response(3, None, [{}]),
        make_window_response(4, [], []),
    ]
    append_responses(make_df(spark, WINDOW.responses, responses), WINDOW, warehouse)
    assert values(warehouse.read(HEADERS), "observation_id") == multiset(1)
    assert values(warehouse.read(DETAILS), "observation_id") == multiset(1, 1, None)
    assert values(warehouse.read(LOAD_AUDIT).drop("feed")) == multiset(
        (1, HEADERS.name, 1, True, None),
        (1, DETAILS.name, 2, True, None),
        (2, "", 0, False, "record"),
        (3, DETAILS.name, 1, True, None),
    )


def test_reload_with_new_load_id_duplicates_rows_without_changing_program_summary(
    spark, warehouse
):
    warehouse.table(PROGRAMS).append(make_df(spark, PROGRAMS, [{}]))
    feed_dfs = make_snapshot_responses(spark, [(1, [1])]), make_df(
        spark, WINDOW.responses, [make_window_response(1, [header()], [])]
    )
    for load_id in ("monday", "monday", "tuesday"):
        run_feeds(*feed_dfs, warehouse, utc_time("2024-01-11"), load_id)
        assert values(
            warehouse.view("program_summary"), "total_sites", "total_observations"
        ) == multiset((1, 1))
    assert warehouse.view("recent_observations").count() == 2


def test_snapshot_is_rejected_if_any_response_is_invalid(spark, warehouse):
    warehouse.table(SUMMARY).append(
        make_df(spark, SUMMARY, [{"site_id": 9, "environment": "testing"}])
    )
    invalid_snapshot = [(3, [30]), (3, ["x"])]
    apply_snapshots(make_snapshot_responses(spark, invalid_snapshot), warehouse)
    assert values(warehouse.read(SUMMARY), "site_id") == multiset(9)

    for _ in range(2):
        apply_snapshots(
            make_snapshot_responses(
                spark, [(1, [10]), (2, [20, 20]), (2, [21]), *invalid_snapshot]
            ),
            warehouse,
        )
        assert values(warehouse.read(SUMMARY), "site_id") == multiset(20, 20, 21)
        audit_rows = values(
            warehouse.read(LOAD_AUDIT), "run_id", "rows_loaded", "error"
        )
        assert audit_rows == multiset((1, 1, None), (2, 3, None), (3, 0, "record"))


def test_empty_snapshot_truncates_table_and_stale_snapshot_is_ignored(spark, warehouse):
    apply_snapshots(make_snapshot_responses(spark, [(1, [10]), (5, [])]), warehouse)
    apply_snapshots(make_snapshot_responses(spark, [(4, [40])]), warehouse)
    assert warehouse.read(SUMMARY).isEmpty()
    assert values(warehouse.read(LOAD_AUDIT), "run_id", "rows_loaded") == multiset(
        (1, 1), (5, 0)
    )


def test_backfill_commits_each_day_in_a_batch_separately(spark, warehouse):
    rows = [
        make_window_response(
            day, [header(day)], [{"observation_id": day}], fetched_at=f"2024-01-0{day}"
        )
        for day in (3, 1, 2)
    ]
    stop_before = (date(2024, 1, 2), DETAILS)
    assert not backfill(
        make_df(spark, WINDOW.responses, rows),
        warehouse,
        7,
        lambda *commit: commit == stop_before,
    )
    assert values(warehouse.read(HEADERS), "observation_id") == multiset(1, 2)
    assert values(warehouse.read(DETAILS), "observation_id") == multiset(1)
    assert not warehouse.uncommitted_drafts()


@pytest.mark.parametrize(
    "stop_before", [DETAILS, None], ids=["half loaded", "finished"]
)
def test_backfill_loads_late_arriving_response_exactly_once(
    spark, traced_warehouse, stop_before
):
    rows = [
        make_window_response(
            hour, [header()], [{}], fetched_at=f"2024-01-01 {hour:02}:00"
        )
        for hour in (8, 20)
    ]
    backfill(
        make_df(spark, WINDOW.responses, rows[:1]),
        traced_warehouse,
        should_stop=lambda _, spec: spec == stop_before,
    )
    for _ in range(2):
        assert backfill(make_df(spark, WINDOW.responses, rows), traced_warehouse)
    row_counts = values(
        stored_totals(traced_warehouse, "response_id"),
        "response_id",
        "header_rows",
        "detail_rows",
    )
    assert row_counts == multiset((8, 1, 1), (20, 1, 1))


def test_reading_missing_or_stale_merged_headers_raises(spark, warehouse):
    audits = StoredAudits(warehouse, merged=True)
    for n in (1, 2):
        warehouse.table(HEADERS).append(make_df(spark, HEADERS, [header(n, site_id=n)]))
        with pytest.raises(ValueError, match="absent or behind"):
            audits.site_headers()
        merge.merge_stored_headers(warehouse)
        assert audits.site_headers().count() == n


def test_rollup_refresh_skips_files_for_unrelated_id_ranges(spark, warehouse):
    refresh_daily_counts(make_df(spark, HEADERS, [header(1, site_id=1)]), warehouse)
    for path in list_data_files(warehouse.table(COUNTED_HEADERS)):
        path.write_bytes(b"deliberately corrupted for the test")
    refresh_daily_counts(
        make_df(spark, HEADERS, [header(20_000, site_id=1)]), warehouse
    )
    assert values(warehouse.read(DAILY_COUNTS)) == multiset((date(2024, 1, 10), 1, 2))


def test_answer_merge_is_idempotent_and_order_independent(
    spark, warehouse, awkward_dir
):
    source = DataFolder(spark, awkward_dir)
    table = warehouse.table(merge.CURRENT_ANSWERS)
    table.append(source.read(DETAILS))
    with merge.fetched_rows(
        source.read(WINDOW.responses), WINDOW, DETAILS, warehouse
    ) as fetched_df:
        for predicate in ("response_id >= 80", "response_id < 100", "true"):
            merge.replace_answers(fetched_df.where(predicate), warehouse)
    merged_df = table.rows().select(DETAILS.columns)
    assert_same_as_sql(
        merged_df, create_duckdb_connection(awkward_dir), get_plan_sql("answer_merge")
    )


def test_tracer_upsert_updates_only_when_version_is_strictly_newer(spark, warehouse):
    def upsert(name, day, *tracer_ids):
        rows = [
            {
                "tracer_id": t,
                "tracer_name": name,
                "created_at": day,
                "last_updated": day,
            }
            for t in tracer_ids
        ]
        return values(
            merge.upsert_tracers(make_df(spark, TRACERS, rows), warehouse),
            "tracer_id",
            "action",
        )

    assert upsert("a", "2024-01-01", 1) == multiset((1, "inserted"))
    assert upsert("b", "2024-01-02", 1, 2) == multiset((1, "updated"), (2, "inserted"))
    assert upsert("c", "2024-01-02", 1, 2) == multiset((1, "kept"), (2, "kept"))
    stored_rows = values(
        warehouse.read(merge.CURRENT_TRACERS), "tracer_name", "created_at"
    )
    assert stored_rows == multiset(
        ("b", utc_time("2024-01-01")), ("b", utc_time("2024-01-02"))
    )
