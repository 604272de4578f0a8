"""Plans that load a data directory's saved responses, each into a new warehouse."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import timestamp_or_now, utc_day
from auditlake.loads import merge, quarantine, replies
from auditlake.loads.append import validate_and_append, append_responses
from auditlake.loads.audit import CALL_AUDIT, LOAD_AUDIT
from auditlake.loads.backfill import backfill, stored_totals
from auditlake.loads.daily_rollup import DAILY_COUNTS, refresh_daily_counts
from auditlake.loads.feeds import (
    run_feeds,
    serve_summary_requests,
    serve_window_requests,
)
from auditlake.loads.missing_sites import fill_missing_sites
from auditlake.loads.organization_settings import ORGANIZATION_SETTINGS, upsert_settings
from auditlake.loads.snapshot import apply_snapshots
from auditlake.plans.context import CLOCK, load_tables, new_warehouse, responses, table
from auditlake.schemas import (
    CONFIG_DOCUMENTS,
    DETAILS,
    HEADERS,
    LOAD_REQUESTS,
    PROGRAMS,
    SITES,
    STORED_TABLES,
    STRICT_HEADERS,
    SUMMARY,
    TRACERS,
)
from auditlake.scratch import materialize, create_scratch_folder
from auditlake.sources.envelopes import MASTER, SNAPSHOT, WINDOW
from auditlake.sources.service import RecordedService, Service
from auditlake.warehouse.catalog import Warehouse


def summary_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the summary table with each valid snapshot in order and return the result."""
    warehouse = load_tables(new_warehouse(spark), data_dir, SUMMARY)
    apply_snapshots(responses(spark, data_dir, SNAPSHOT), warehouse)
    return warehouse.read(SUMMARY)


def window_load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid window responses to the header and detail tables and return the headers."""
    return _load_windows(spark, data_dir).read(HEADERS)


def window_load_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid window responses to the header and detail tables and return the details."""
    return _load_windows(spark, data_dir).read(DETAILS)


def master_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load programs, sites and tracers into empty tables and return the stored entities."""
    warehouse = new_warehouse(spark)
    append_responses(responses(spark, data_dir, MASTER), MASTER, warehouse)
    entities = [
        warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"),
            F.col(f"{entity}_id").alias("entity_id"),
            F.col(f"{entity}_name").alias("entity_name"),
            (
                "is_active"
                if spec == PROGRAMS
                else F.lit(None).cast("boolean").alias("is_active")
            ),
            "created_at",
            "last_updated",
            "environment",
        )
        for spec, entity in (
            (PROGRAMS, "program"),
            (SITES, "site"),
            (TRACERS, "tracer"),
        )
    ]
    return reduce(DataFrame.union, entities)


def feeds_to_reports(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Load both feeds on top of the stored tables and return the program summary view."""
    warehouse = new_warehouse(spark)
    load_tables(warehouse, data_dir, *STORED_TABLES)
    run_feeds(
        responses(spark, data_dir, SNAPSHOT),
        responses(spark, data_dir, WINDOW),
        warehouse,
        clock,
    )
    return warehouse.view("program_summary")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return the audit records for every run."""
    warehouse = new_warehouse(spark)
    apply_snapshots(responses(spark, data_dir, SNAPSHOT), warehouse)
    append_responses(responses(spark, data_dir, WINDOW), WINDOW, warehouse)
    return warehouse.read(LOAD_AUDIT)


def window_load_resume(
    spark: SparkSession, data_dir: str, days_per_pass: int = 8
) -> DataFrame:
    """Interrupt a backfill between the first day's header and detail writes, resume it, and return daily totals."""
    warehouse = new_warehouse(spark, track_origin=True)
    saved_responses = table(spark, data_dir, WINDOW.responses)
    backfill(saved_responses, warehouse, should_stop=lambda day, spec: spec == DETAILS)

    reopened_warehouse = warehouse.reopened()
    backfill(saved_responses, reopened_warehouse, days_per_pass)
    return stored_totals(
        reopened_warehouse, utc_day("fetched_at").alias("fetch_day")
    ).drop("last_loaded_at")


def window_request_to_reply(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Serve every window request, by default from the saved responses, and count the rows stored for each."""
    warehouse = new_warehouse(spark, track_origin=True)
    requests = table(spark, data_dir, LOAD_REQUESTS)
    service = service or RecordedService(table(spark, data_dir, WINDOW.responses))
    results = serve_window_requests(
        requests, service, create_scratch_folder(spark, "answers").path, warehouse
    ).drop("reply")
    calls = warehouse.read(CALL_AUDIT).select(
        "request_id", F.col("run_id").alias("response_id")
    )
    for spec, count_col in ((HEADERS, "header_rows"), (DETAILS, "detail_rows")):
        counts = (
            warehouse.table(spec)
            .rows()
            .groupBy("response_id")
            .count()
            .join(calls, "response_id")
        )
        results = results.join(
            counts.groupBy("request_id").agg(F.sum("count").alias(count_col)),
            "request_id",
            "left",
        )
    return results.fillna(0)


def summary_request_to_reply(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Serve every summary request, by default from the saved responses, against a copy of the summary table."""
    warehouse = load_tables(new_warehouse(spark), data_dir, SUMMARY)
    requests = table(spark, data_dir, LOAD_REQUESTS)
    service = service or RecordedService(table(spark, data_dir, SNAPSHOT.responses))
    return serve_summary_requests(
        requests, service, create_scratch_folder(spark, "answers").path, warehouse
    ).drop("reply")


def header_site_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sites in a copy of the header table and return the evidence for each."""
    headers = load_tables(new_warehouse(spark), data_dir, HEADERS).table(HEADERS)
    return fill_missing_sites(
        headers, responses(spark, data_dir, WINDOW), table(spark, data_dir, TRACERS)
    )


def window_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each window load request."""
    requests = table(spark, data_dir, LOAD_REQUESTS)
    return replies.window_replies(requests, responses(spark, data_dir, WINDOW))


def summary_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each summary load request."""
    requests = table(spark, data_dir, LOAD_REQUESTS)
    return replies.snapshot_replies(requests, responses(spark, data_dir, SNAPSHOT))


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the window feed's bad records and return their field-level errors."""
    warehouse = new_warehouse(spark)
    quarantine.quarantine_records(responses(spark, data_dir, WINDOW), WINDOW, warehouse)
    return quarantine.read_quarantine_errors(warehouse)


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append all headers to the strict table and return the NOT NULL check results."""
    return validate_and_append(
        table(spark, data_dir, HEADERS), new_warehouse(spark).table(STRICT_HEADERS)
    )


def header_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest version of each observation, then upsert the headers from the fetched windows."""
    warehouse = new_warehouse(spark)
    merge.upsert_headers(table(spark, data_dir, HEADERS), warehouse)
    merge.merge_fetched_headers(responses(spark, data_dir, WINDOW), warehouse)
    return warehouse.read(merge.CURRENT_HEADERS)


def answer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored answers of each fetched observation and return the merged table."""
    warehouse = new_warehouse(spark)
    warehouse.table(merge.CURRENT_ANSWERS).append(table(spark, data_dir, DETAILS))
    merge.merge_fetched_answers(responses(spark, data_dir, WINDOW), warehouse)
    return warehouse.read(merge.CURRENT_ANSWERS).select(DETAILS.columns)


def tracer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched checklists into the tracer table and return the merge outcome for each."""
    warehouse = new_warehouse(spark)
    warehouse.table(merge.CURRENT_TRACERS).append(table(spark, data_dir, TRACERS))
    return merge.merge_fetched_tracers(responses(spark, data_dir, MASTER), warehouse)


def config_settings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all submissions and return each organization's latest valid settings."""
    warehouse = new_warehouse(spark)
    upsert_settings(table(spark, data_dir, CONFIG_DOCUMENTS), warehouse)
    return warehouse.read(ORGANIZATION_SETTINGS)


def daily_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 1, 16, tzinfo=UTC),
) -> DataFrame:
    """Return the daily counts as of ``built_at`` and after an incremental refresh with the later records."""
    warehouse = new_warehouse(spark)
    headers = table(spark, data_dir, HEADERS)
    is_before_build = F.col("last_updated") < timestamp_or_now(built_at)
    refresh_daily_counts(headers.where(is_before_build), warehouse)
    before = materialize(
        warehouse.read(DAILY_COUNTS).withColumnRenamed(
            "observations", "observations_before"
        )
    )
    refresh_daily_counts(headers.where(~is_before_build), warehouse)
    after = warehouse.read(DAILY_COUNTS).withColumnRenamed(
        "observations", "observations_after"
    )
    return before.join(after, ["observation_day", "site_id"], "full").fillna(0)


def _load_windows(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = load_tables(new_warehouse(spark), data_dir, *WINDOW.tables)
    append_responses(responses(spark, data_dir, WINDOW), WINDOW, warehouse)
    return warehouse
