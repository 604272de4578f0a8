"""Tests for service calls using a stub HTTP transport. All tokens and URLs are fake."""

from __future__ import annotations

import io
import json
import urllib.error
import uuid

import pyarrow.parquet as pq
import pytest

from auditlake.loads.append import append_responses
from auditlake.loads.audit import CALL_AUDIT, LOAD_AUDIT
from auditlake.loads.feeds import serve_summary_requests, serve_window_requests
from auditlake.loads.snapshot import apply_snapshots
from auditlake.schemas import DETAILS, LOAD_REQUESTS, SUMMARY
from auditlake.sources.envelopes import SNAPSHOT, WINDOW
from auditlake.sources.fetch import fetch_snapshots, fetch_windows
from auditlake.sources.service import HttpService, RecordedService
from tests.support import multiset, make_df, values

AUTH = {"auth_headers": {"Authorization": "Bearer made-up-token"}}


@pytest.fixture
def calls(tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    return calls_dir


@pytest.fixture
def service(calls):
    """Return a stubbed service that records each call to a file. Site 2 returns HTTP 503 and site 3 times out."""

    def open_url(request, timeout):
        payload = json.loads(request.data or "{}")
        call_record = [
            request.get_method(),
            request.get_header("Authorization"),
            payload,
        ]
        (calls / uuid.uuid4().hex).write_text(json.dumps(call_record))
        if payload.get("site_id") == "2":
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)
        if payload.get("site_id") == "3":
            raise TimeoutError
        body = {
            "observation_details": [{"question_id": 5}],
            "observation_summary": [{"site_id": 6}],
        }
        response = io.BytesIO(json.dumps(body).encode())
        response.status = 200
        return response

    return HttpService("https://audits.invalid/feed", connections=2, open_url=open_url)


def read_recorded_calls(calls):
    return sorted((json.loads(path.read_text()) for path in calls.iterdir()), key=str)


def test_fetch_windows_calls_each_site_once_across_repeated_reads(
    spark, warehouse, service, calls, tmp_path
):
    dates = {"from_date": "01/09/2024", "thru_date": "2024-01-02"}
    requests = [
        {
            "request_id": 1,
            "feed": "window",
            "body": AUTH | dates | {"site_ids": "1, 01,2,x,,3"},
        },
        {"request_id": 2, "feed": "window", "body": dates | {"site_ids": "4"}},
    ]
    responses_df = fetch_windows(
        make_df(spark, LOAD_REQUESTS, requests), service, str(tmp_path / "answers")
    )
    append_responses(responses_df, WINDOW, warehouse)

    assert values(responses_df, "site_id", "http_status") == multiset(
        (1, 200), (2, 503), (3, None)
    )
    assert values(warehouse.read(DETAILS), "question_id") == multiset(5)
    assert read_recorded_calls(calls) == [
        ["POST", "Bearer made-up-token", {"site_id": site} | dates] for site in "123"
    ]
    assert "made-up-token" not in str(pq.read_table(tmp_path / "answers").to_pylist())


def test_fetch_snapshots_skips_requests_without_auth_headers(
    spark, warehouse, service, calls, tmp_path
):
    requests = [
        {"request_id": 1, "feed": "summary", "body": AUTH},
        {
            "request_id": 2,
            "feed": "summary",
            "body": {"other": 1},
            "received_at": "2024-01-02",
        },
    ]
    responses_df = fetch_snapshots(
        make_df(spark, LOAD_REQUESTS, requests), service, str(tmp_path / "answers")
    )
    apply_snapshots(responses_df, warehouse)

    assert read_recorded_calls(calls) == [["GET", "Bearer made-up-token", {}]]
    assert values(warehouse.read(SUMMARY), "site_id") == multiset(6)


def test_each_request_returns_fetch_and_load_status(
    spark, warehouse, service, tmp_path
):
    window = AUTH | {"from_date": "2024-01-01", "thru_date": "2024-01-02"}
    requests = [
        ("window", window | {"site_ids": "1"}),
        ("window", window | {"site_ids": "1,2"}),
        ("window", window),
    ]
    requests += [("summary", AUTH), ("summary", {})]
    requests_df = make_df(
        spark,
        LOAD_REQUESTS,
        [{"request_id": n, "feed": f, "body": b} for n, (f, b) in enumerate(requests)],
    )

    window_results_df = serve_window_requests(
        requests_df, service, str(tmp_path / "windows"), warehouse
    )
    summary_results_df = serve_summary_requests(
        requests_df, service, str(tmp_path / "summaries"), warehouse
    )
    format_error = (
        '{{"success":false,"error":"Observation {} processing failed: {}"}}'.format
    )
    assert values(window_results_df, "request_id", "status_code", "reply") == multiset(
        (0, 200, '{"success":true}'),
        (1, 500, format_error("details", "http")),
        (2, 500, format_error("details", "Missing required field: site_ids")),
    )
    assert values(summary_results_df, "request_id", "status_code", "reply") == multiset(
        (3, 200, '{"success":true}'),
        (4, 500, format_error("summary", "Missing required authentication headers")),
    )
    assert values(warehouse.read(DETAILS), "question_id") == multiset(5)
    assert values(warehouse.read(SUMMARY), "site_id") == multiset(6)


def test_missing_response_is_audited_and_fails_only_its_own_request(
    spark, warehouse, tmp_path
):
    window = AUTH | {"from_date": "2024-01-01", "thru_date": "2024-01-02"}
    requests = [
        {"request_id": n, "feed": "window", "body": window | {"site_ids": s}}
        for n, s in enumerate(["1", "1,2", "x"])
    ]
    responses = [
        {
            "response_id": 10 + n,
            "request_id": n,
            "body": {DETAILS.name: [{"question_id": n}]},
        }
        for n in (0, 1)
    ]
    recorded_service = RecordedService(make_df(spark, WINDOW.responses, responses))
    path = str(tmp_path / "answers")

    results_df = serve_window_requests(
        make_df(spark, LOAD_REQUESTS, requests), recorded_service, path, warehouse
    )
    assert values(results_df, "request_id", "status_code", "calls") == multiset(
        (0, 200, 1), (1, 500, 2), (2, 500, 0)
    )
    assert values(warehouse.read(DETAILS), "question_id") == multiset(0)
    assert values(warehouse.read(CALL_AUDIT).drop("feed")) == multiset(
        (0, 1, 10, None, True), (1, 1, 11, None, False), (1, 2, None, "http", False)
    )
    assert values(warehouse.read(LOAD_AUDIT), "error") == multiset(
        None, "withheld", "http"
    )
    assert append_responses(spark.read.parquet(path), WINDOW, warehouse) == 1


@pytest.mark.parametrize(("status", "sites"), [(200, [1, 2]), (500, [7, 8, 9])])
def test_snapshot_spanning_midnight_loads_atomically(
    spark, warehouse, tmp_path, status, sites
):
    warehouse.table(SUMMARY).append(
        make_df(spark, SUMMARY, [{"site_id": site} for site in (7, 8, 9)])
    )
    responses = [
        {
            "response_id": n,
            "fetched_at": time,
            "http_status": code,
            "body": {SUMMARY.name: [{"site_id": n}]},
        }
        for n, time, code in [
            (1, "2024-01-02 23:59", 200),
            (2, "2024-01-03 00:01", status),
        ]
    ]
    requests = [
        {
            "request_id": day,
            "feed": "summary",
            "body": AUTH,
            "received_at": f"2024-01-0{day}",
        }
        for day in (1, 2, 3)
    ]
    recorded_service = RecordedService(make_df(spark, SNAPSHOT.responses, responses))
    results_df = serve_summary_requests(
        make_df(spark, LOAD_REQUESTS, requests),
        recorded_service,
        str(tmp_path / "answers"),
        warehouse,
    )
    assert values(
        results_df, "request_id", "snapshot_id", "status_code", "table_rows"
    ) == multiset(
        (1, None, 500, 3), (2, 1, status, len(sites)), (3, None, 500, len(sites))
    )
    assert values(warehouse.read(SUMMARY), "site_id") == multiset(*sites)
    assert values(warehouse.read(CALL_AUDIT), "run_id") == multiset(None, 1, None)
