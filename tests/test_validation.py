"""Tests for validation of settings documents and load requests. The invalid inputs are synthetic."""

from __future__ import annotations

import json

import pytest

from auditlake import Settings
from auditlake.schemas import CONFIG_DOCUMENTS, LOAD_REQUESTS
from auditlake.validation import settings_documents as documents
from auditlake.validation.requests import rejected_requests
from auditlake.validation.settings_documents import (
    CLUSTERING,
    DATASET,
    ENVIRONMENT,
    PROJECT,
    RETENTION,
)
from tests.awkward import ABSENT, settings_with
from tests.support import multiset, make_df, physical_plan, values


def make_config_documents_df(spark, *bodies):
    return make_df(
        spark,
        CONFIG_DOCUMENTS,
        [{"config_id": n, "body": body} for n, body in enumerate(bodies)],
    )


def test_validation_counts_errors_from_first_failing_stage(spark):
    cases = [
        (settings_with({RETENTION: 1}), None, 0),
        (
            settings_with({RETENTION: 365, CLUSTERING: [1, None, 1, 1], "extra": 1}),
            None,
            0,
        ),
        (settings_with({RETENTION: True, PROJECT: ""}), None, 0),
        (
            settings_with({RETENTION: False, CLUSTERING: [], ENVIRONMENT: "prod"}),
            "value",
            3,
        ),
        (settings_with({RETENTION: 366}), "value", 1),
        (settings_with({CLUSTERING: [1] * 5, ENVIRONMENT: "Testing"}), "value", 2),
        (settings_with({RETENTION: "30", CLUSTERING: "k"}), "structure", 2),
        (settings_with({RETENTION: 30.0}), "structure", 1),
        (settings_with({PROJECT: None, RETENTION: 0}), "structure", 1),
        (settings_with({"gcp": []}), "structure", 1),
        (settings_with({"gcp.bigquery": {}}), "structure", 4),
        ({}, "structure", 2),
        ([], "parse", 1),
        ('{"gcp":', "parse", 1),
        (None, "parse", 1),
    ]
    results_df = documents.validate_documents(
        make_config_documents_df(spark, *[body for body, _, _ in cases])
    )
    assert sorted(values(results_df)) == [
        (n, not stage, stage, count) for n, (_, stage, count) in enumerate(cases)
    ]
    assert "Exchange" not in physical_plan(results_df)


def test_structure_errors_include_path_and_suppress_nested_errors(spark):
    body = settings_with(
        {
            "audit_api": None,
            "gcp.bigquery": ABSENT,
            PROJECT: True,
            "gcp.batch_size": 1e3,
        }
    )
    violations_df = documents.find_violations(
        make_config_documents_df(spark, body, "unreadable"), documents.structure_rules()
    )
    assert values(violations_df, "rule", "message") == multiset(
        ("type", "Invalid type for audit_api: expected dict"),
        ("missing", "Missing required key: gcp.bigquery"),
        ("type", "Invalid type for gcp.project_id: expected str, got bool"),
        ("type", "Invalid type for gcp.batch_size: expected int, got float"),
    )


def test_empty_required_settings_are_reported_in_one_violation(spark):
    non_empty_body = settings_with({PROJECT: " ", DATASET: "0", ENVIRONMENT: [0]})
    violations_df = documents.find_missing_required_settings(
        make_config_documents_df(
            spark, non_empty_body, settings_with({PROJECT: 0.0, ENVIRONMENT: {}})
        )
    )
    message = "Missing required variables: Project ID, Environment"
    assert values(violations_df) == multiset(
        (1, "non_empty", f"{PROJECT}, {ENVIRONMENT}", message)
    )


def test_rejected_request_reports_first_missing_key(spark):
    complete_body = dict.fromkeys(
        ["thru_date", "from_date", "site_ids", "auth_headers"]
    )
    cases = [
        ("window", complete_body),
        ("window", {"auth_headers": 1}),
        ("window", {}),
        ("summary", {}),
        ("x", {}),
    ]
    rows = [
        {"request_id": n, "feed": feed, "body": body}
        for n, (feed, body) in enumerate(cases)
    ]
    assert values(
        rejected_requests(make_df(spark, LOAD_REQUESTS, rows)),
        "request_id",
        "path",
        "message",
    ) == multiset(
        (1, "site_ids", "Missing required field: site_ids"),
        (2, "", "Missing request data"),
        (3, "auth_headers", "Missing required authentication headers"),
    )


def test_valid_document_is_parsed_into_settings(spark):
    document_json = json.dumps(settings_with({CLUSTERING: ["hco_id", "zip"]}))
    clustering = {"hco_details": ["hco_id", "zip"], "observation_summary": ["hco_id"]}
    settings = documents.settings_from_document(spark, document_json)
    assert settings == Settings("audit-test", "audits", "testing", 30, clustering)
    assert settings.database == "audit_test_audits"


def test_invalid_document_raises_with_all_errors(spark):
    with pytest.raises(
        ValueError, match="between 1 and 365; environment must be one of"
    ):
        documents.settings_from_document(
            spark, json.dumps(settings_with({RETENTION: 0, ENVIRONMENT: "x"}))
        )


@pytest.mark.parametrize(
    "wrong",
    [
        {"project_id": ""},
        {"dataset_id": ""},
        {"environment": ""},
        {"environment": "Production"},
        {"retention_days": 0},
        {"retention_days": 366},
        {"clustering": {"program": ["program_id"]}},
        {"clustering": {"programs": []}},
        {"clustering": {"programs": ["site_id"]}},
        {"clustering": {"hco_details": ["site_id", "hco_id", "zip", "state", "city"]}},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**{"project_id": "p", "dataset_id": "d"} | wrong)
