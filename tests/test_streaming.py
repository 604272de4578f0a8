"""Tests for streaming jobs with out-of-order batches and restarts between batches."""

from __future__ import annotations

import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditlake import DataFolder
from auditlake.loads.backfill import stored_totals
from auditlake.loads.merge import CURRENT_HEADERS
from auditlake.loads.quarantine import REJECTED_RESPONSES
from auditlake.plans.statements import get_plan_sql
from auditlake.schemas import (
    DETAILS,
    HEADERS,
    LOAD_REQUESTS,
    PROGRAMS,
    SUMMARY,
    WINDOW_RESPONSES,
)
from auditlake.sources.envelopes import FEEDS
from auditlake.streaming import alerts, closed_days, counts, ingest, monitors
from tests.support import (
    add_file,
    assert_same_as_sql,
    utc_time,
    multiset,
    list_data_files,
    create_duckdb_connection,
    header,
    values,
)

# Maps each plan name to (job function, source tables, result reader).
JOBS = {
    "stream_window_ingest": (
        ingest.ingest_windows,
        [WINDOW_RESPONSES],
        lambda w: stored_totals(w, "site_id"),
    ),
    "stream_current_headers": (
        ingest.keep_current_headers,
        [HEADERS],
        lambda w: w.read(CURRENT_HEADERS),
    ),
    "stream_recent_counts": (
        counts.keep_recent_counts,
        [HEADERS],
        lambda w: w.read(counts.RECENT_COUNTS),
    ),
    "stream_program_summary": (
        counts.keep_program_report,
        [HEADERS],
        lambda w: w.read(counts.PROGRAM_REPORT),
    ),
    "stream_finding_alerts": (
        alerts.raise_finding_alerts,
        [HEADERS, DETAILS],
        lambda w: w.read(alerts.FINDING_ALERTS),
    ),
    "stream_feed_health": (
        monitors.track_feed_health,
        [feed.responses for feed in FEEDS],
        lambda w: w.read(monitors.FEED_HEALTH),
    ),
    "stream_feed_outages": (
        monitors.track_outages,
        [WINDOW_RESPONSES],
        monitors.outages,
    ),
    "stream_request_timeouts": (
        monitors.track_unanswered_requests,
        [LOAD_REQUESTS, WINDOW_RESPONSES],
        lambda w: monitors.timed_out_requests(w, datetime.max),
    ),
}


def run_streaming_job(start_query, specs, input_dir, warehouse) -> None:
    streams = map(DataFolder(warehouse.spark, str(input_dir)).stream, specs)
    start_query(*streams, warehouse.reopened()).awaitTermination()


def test_rejected_response_is_quarantined_with_body(warehouse, tmp_path):
    add_file(
        tmp_path,
        WINDOW_RESPONSES,
        [{"response_id": 1, "body": {}}, {"response_id": 2, "body": "<html>"}],
    )
    run_streaming_job(ingest.ingest_windows, [WINDOW_RESPONSES], tmp_path, warehouse)
    assert values(
        warehouse.read(REJECTED_RESPONSES), "response_id", "body", "fault"
    ) == multiset((2, "<html>", "parse"))


def test_glob_pattern_discovers_new_data_folders(spark, warehouse, tmp_path):
    for day in (1, 2):
        response = {"response_id": day, "body": {HEADERS.name: [header(day)]}}
        add_file(tmp_path / "raw" / str(day), WINDOW_RESPONSES, [response])
        run_streaming_job(
            ingest.ingest_windows, [WINDOW_RESPONSES], tmp_path / "raw/*", warehouse
        )
    assert values(warehouse.read(HEADERS), "observation_id") == multiset(1, 2)
    assert (
        DataFolder(spark, str(tmp_path / "raw/*")).read(WINDOW_RESPONSES).count() == 2
    )


def test_late_arriving_success_splits_outage(warehouse, tmp_path):
    def process_batch(*attempts):
        rows = [
            {"response_id": d, "fetched_at": f"2024-01-{d:02d}", "http_status": s}
            for d, s in attempts
        ]
        add_file(tmp_path, WINDOW_RESPONSES, rows)
        run_streaming_job(
            monitors.track_outages, [WINDOW_RESPONSES], tmp_path, warehouse
        )
        return values(
            monitors.outages(warehouse), "first_response_id", "failures", "recovered_at"
        )

    assert process_batch((1, 500), (9, None), (20, 500)) == multiset((1, 3, None))
    assert process_batch((15, 200)) == multiset((1, 2, utc_time("2024-01-15")))
    assert process_batch((2, 200)) == multiset()


def test_request_timeout_is_cleared_by_late_arriving_response_fetched_within_deadline(
    warehouse, tmp_path
):
    def compute_timeouts(as_of):
        run_streaming_job(
            monitors.track_unanswered_requests,
            [LOAD_REQUESTS, WINDOW_RESPONSES],
            tmp_path,
            warehouse,
        )
        return values(
            monitors.timed_out_requests(warehouse, utc_time(as_of)), "failed_attempts"
        )

    add_file(
        tmp_path, LOAD_REQUESTS, [{"feed": "window", "received_at": "2024-01-01 10:00"}]
    )
    add_file(
        tmp_path,
        WINDOW_RESPONSES,
        [{"fetched_at": "2024-01-01 10:01", "http_status": None}],
    )
    assert compute_timeouts("2024-01-01 10:15") == multiset()
    assert compute_timeouts("2024-01-01 10:16") == multiset(1)
    add_file(
        tmp_path,
        WINDOW_RESPONSES,
        [{"response_id": 2, "fetched_at": "2024-01-01 10:15"}],
    )
    assert compute_timeouts("2024-02-01") == multiset()


def test_closed_days_are_independent_of_backlog_order_and_batch_size(
    spark, warehouse, sample_dir, tmp_path
):
    headers = pq.read_table(f"{sample_dir}/{HEADERS.name}.parquet").sort_by(
        [("last_updated", "descending")]
    )
    for batch in headers.to_batches(len(headers) // 3 + 1):
        add_file(tmp_path, HEADERS, pa.Table.from_batches([batch]))
    file_per_batch_stream = DataFolder(spark, str(tmp_path)).stream(
        HEADERS, batch_bytes=1
    )
    query = closed_days.publish_closed_days(
        file_per_batch_stream, warehouse, clock=utc_time("2024-01-30 12:00")
    )
    assert query.lastProgress.batchId == 2
    published_df = closed_days.published_days(warehouse)
    assert_same_as_sql(
        published_df,
        create_duckdb_connection(sample_dir),
        get_plan_sql("stream_closed_day_counts"),
    )
    assert (
        sum(values(published_df, "late_headers").elements())
        == warehouse.read(closed_days.LATE_HEADERS).count()
    )


def test_new_batch_does_not_scan_old_segments_or_outages(warehouse, tmp_path):
    def process_batch(*attempts):
        rows = [
            {"response_id": d, "fetched_at": f"2024-01-{d:02d}", "http_status": s}
            for d, s in attempts
        ]
        add_file(tmp_path, WINDOW_RESPONSES, rows)
        run_streaming_job(
            monitors.track_outages, [WINDOW_RESPONSES], tmp_path, warehouse
        )

    process_batch((1, 500), (2, 500), (3, 200))
    tables = map(
        warehouse.table,
        (monitors.FETCH_ATTEMPTS, monitors.FETCH_SEGMENTS, monitors.FAILURE_RUNS),
    )
    original_contents = {
        path: path.read_bytes() for table in tables for path in list_data_files(table)
    }
    for path in original_contents:
        path.write_bytes(b"deliberately corrupted for the test")
    process_batch((10, 500))
    process_batch((20, 500), (21, 200))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert values(
        monitors.outages(warehouse), "first_response_id", "failures"
    ) == multiset((1, 2), (10, 2))
