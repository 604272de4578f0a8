"""Fetch plans for a data directory's loader requests, replaying its recorded responses by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.plans.context import table
from auditlake.schemas import LOAD_REQUESTS, SUMMARY_RESPONSES, WINDOW_RESPONSES
from auditlake.scratch import create_scratch_folder
from auditlake.sources.envelopes import http_ok
from auditlake.sources.fetch import fetch_snapshots, fetch_windows
from auditlake.sources.service import RecordedService, Service


def source_window(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Make one call per window request and site, and return each call's outcome."""
    service = service or RecordedService(table(spark, data_dir, WINDOW_RESPONSES))
    responses = fetch_windows(
        table(spark, data_dir, LOAD_REQUESTS),
        service,
        create_scratch_folder(spark, "answers").path,
    )
    return _select_call_outcomes(
        responses, "request_id", "site_id", "from_date", "thru_date"
    )


def source_snapshot(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Fetch the summary for each day on which it was requested, and return the responses."""
    service = service or RecordedService(table(spark, data_dir, SUMMARY_RESPONSES))
    responses = fetch_snapshots(
        table(spark, data_dir, LOAD_REQUESTS),
        service,
        create_scratch_folder(spark, "answers").path,
    )
    return _select_call_outcomes(responses, "request_id", "snapshot_id", "hco_id")


def _select_call_outcomes(answers: DataFrame, *call_cols: str) -> DataFrame:
    body = F.when(http_ok(), F.col("body"))
    return answers.select(
        *call_cols,
        "response_id",
        "http_status",
        http_ok().alias("ok"),
        body.alias("body"),
    )
