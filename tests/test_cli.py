"""End-to-end CLI tests, from settings validation to report output."""

from __future__ import annotations

import json
import uuid

import pyarrow.parquet as pq
import pytest

from auditlake import cli
from auditlake.plans.statements import get_plan_sql
from auditlake.schemas import (
    HEADERS,
    LOAD_REQUESTS,
    SUMMARY,
    SUMMARY_RESPONSES,
    WINDOW_RESPONSES,
)
from auditlake.validation.settings_documents import DATASET, ENVIRONMENT, RETENTION
from auditlake.warehouse.export import read_documents
from tests.awkward import settings_with
from tests.support import add_file, assert_same_as_sql, create_duckdb_connection, header


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that shares no catalog state between commands."""

    def run(*args, **overrides):
        settings = settings_with(
            {DATASET: uuid.uuid4().hex, ENVIRONMENT: "production"} | overrides
        )
        (tmp_path / "settings.json").write_text(json.dumps(settings))
        common_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--settings",
            tmp_path / "settings.json",
        ]
        cli.run(
            [str(arg) for arg in (*args, *common_args, "--clock", "2024-01-30T12:00")],
            spark,
        )

    return run


def test_warehouse_state_persists_across_commands(
    spark, command, awkward_dir, tmp_path, capsys
):
    command("setup")
    command("import", "--data", awkward_dir)
    command("load", "summary", "--data", awkward_dir, "--quarantine")
    command("stream", "window-ingest", "--data", awkward_dir)
    command("optimize")
    command("report", "program_summary", "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_same_as_sql(
        report_df,
        create_duckdb_connection(awkward_dir),
        get_plan_sql("feeds_to_reports"),
    )

    command("expire")
    command("retired")
    stdout = capsys.readouterr().out
    assert "rows_in_files" in stdout and "observation_day=1969-12-30" in stdout


@pytest.mark.parametrize("job", ["load", "serve"])
def test_partial_failure_loads_valid_responses_and_exits_nonzero(
    command, tmp_path, job
):
    def run_with_statuses(*statuses):
        data_dir = tmp_path / uuid.uuid4().hex
        body = {"auth_headers": {}, "site_ids": "1", "from_date": "", "thru_date": ""}
        for n, status in enumerate(statuses):
            add_file(
                data_dir,
                LOAD_REQUESTS,
                [{"request_id": n, "feed": "window", "body": body}],
            )
            response = {
                "http_status": status,
                "body": {
                    HEADERS.name: [header(observation_date="2024-01-29T00:00:00")]
                },
            }
            add_file(
                data_dir,
                WINDOW_RESPONSES,
                [{"request_id": n, "response_id": n} | response],
            )
        command(
            job,
            "window",
            "--data",
            data_dir,
            *(
                ["--replay", data_dir, "--to", data_dir / "answers"]
                if job == "serve"
                else []
            ),
        )

    run_with_statuses(200)
    with pytest.raises(SystemExit, match="1"):
        run_with_statuses(503, 200)
    command("report", "recent_observations", "--output", tmp_path / "recent")
    assert len(pq.read_table(tmp_path / "recent")) == 2


def test_summary_load_fails_while_latest_snapshot_is_rejected(
    command, tmp_path, capsys
):
    add_file(tmp_path, SUMMARY_RESPONSES, [{"snapshot_id": 1, "http_status": 503}])
    for _ in range(2):
        with pytest.raises(SystemExit, match="1"):
            command("load", "summary", "--data", tmp_path)
        assert (
            "1 snapshots newer than the stored one were refused"
            in capsys.readouterr().err
        )
    add_file(
        tmp_path,
        SUMMARY_RESPONSES,
        [{"response_id": 2, "snapshot_id": 2, "body": {SUMMARY.name: []}}],
    )
    command("load", "summary", "--data", tmp_path)


def test_validate_command_prints_parsed_settings(spark, tmp_path, capsys):
    (tmp_path / "settings.json").write_text(json.dumps(settings_with({})))
    cli.run(["validate", str(tmp_path / "settings.json")], spark)
    assert "retention_days=30" in capsys.readouterr().out


def test_invalid_settings_exit_before_creating_warehouse(command, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        command("setup", **{RETENTION: 0})
    assert (
        "partition_expiration_days must be between 1 and 365" in capsys.readouterr().err
    )
    assert not (tmp_path / "warehouse").exists()


def test_runs_plan_by_name(spark, awkward_dir, capsys):
    cli.run(["plan", "validate_required", "--data", awkward_dir], spark)
    assert "Missing request data" in capsys.readouterr().out
