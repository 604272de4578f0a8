"""End-to-end pipelines from loader requests or saved responses to queryable reports."""

from __future__ import annotations

from datetime import datetime
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import HOUR, time_bucket, utc_day
from auditlake.loads.append import append_responses
from auditlake.loads.audit import (
    CALL_AUDIT,
    LOAD_AUDIT,
    build_response_audit,
    build_snapshot_audit,
)
from auditlake.loads.replies import (
    NO_RESPONSE,
    validate_requests,
    error_text,
    reply_json,
)
from auditlake.loads.snapshot import apply_snapshots, snapshot_load_id
from auditlake.operators.columns import repartition_small_scan
from auditlake.operators.joins import skew_join
from auditlake.operators.ordered import max_before, with_cumulative_columns
from auditlake.schemas import SUMMARY
from auditlake.scratch import materialize, staged
from auditlake.sources.envelopes import (
    SNAPSHOT,
    WINDOW,
    Feed,
    is_valid_response,
    validate_responses,
    record_count,
    extract_valid_rows,
)
from auditlake.sources.fetch import fetch_snapshots, fetch_windows
from auditlake.sources.service import Service
from auditlake.warehouse.catalog import Warehouse

# Audit error for a valid response that was skipped because another call in the same request failed.
WITHHELD = "withheld"


def run_feeds(
    summary_responses_df: DataFrame,
    window_responses_df: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    load_id: str | None = None,
) -> None:
    """Set up the tables and views for the warehouse's environment, then load and audit both feeds."""
    warehouse.set_up(as_of)
    apply_snapshots(summary_responses_df, warehouse)
    append_responses(window_responses_df, WINDOW, warehouse, load_id)


def serve_summary_requests(
    requests: DataFrame, service: Service, answers_path: str, warehouse: Warehouse
) -> DataFrame:
    """Validate each summary request, fetch its snapshot, overwrite the summary table, and build a reply.

    Requests are processed in arrival order, and those on the same UTC day share one call and one load.
    A missing or invalid snapshot leaves the table unchanged and fails only its own requests. Raw
    responses are saved without auth headers to the new directory ``answers_path``.

    Returns one row per request with its ``snapshot_id``, reply, ``rows_loaded``, and the resulting ``table_rows``.
    """
    summary_table = warehouse.table(SUMMARY)
    responses_df = fetch_snapshots(requests, service, answers_path)
    initial_row_count = summary_table.rows().count()
    with staged(
        validate_responses(
            repartition_small_scan(responses_df),
            SNAPSHOT,
            warehouse.settings.environment,
        ).drop("body")
    ) as validated_df:
        calls_df = materialize(
            validated_df.groupBy("snapshot_day", "request_id", "snapshot_id").agg(
                _first_error("response_id").alias("fault"),
                F.sum(record_count(SUMMARY)).alias("records"),
            )
        )
        for _, snapshot_id in sorted(
            calls_df.where(is_valid_response())
            .select("snapshot_day", "snapshot_id")
            .collect()
        ):
            records_df = extract_valid_rows(
                validated_df.where(F.col("snapshot_id") == snapshot_id), SUMMARY
            )
            summary_table.commit_replace(
                summary_table.draft(records_df), None, snapshot_load_id(snapshot_id)
            )
    warehouse.append_all(
        {
            LOAD_AUDIT: build_snapshot_audit(calls_df.dropna(subset="snapshot_id")),
            CALL_AUDIT: _build_call_audit(
                calls_df, SNAPSHOT, "snapshot_id", is_valid_response()
            ),
        }
    )

    snapshot_day = F.when(F.col("refusal").isNull(), utc_day("received_at"))
    validated_requests_df = validate_requests(requests, SNAPSHOT).withColumn(
        "snapshot_day", snapshot_day
    )
    results_df = materialize(
        skew_join(
            validated_requests_df, calls_df.drop("request_id"), "snapshot_day", "left"
        )
    )
    failure_reason = F.coalesce("refusal", "fault")
    order_cols = ["received_at", "request_id"]
    successful_load = F.when(failure_reason.isNull(), F.struct(*order_cols, "records"))
    return with_cumulative_columns(
        results_df,
        [],
        order_cols,
        time_bucket("received_at", HOUR),
        last_load=max_before(successful_load),
    ).select(
        "request_id",
        "snapshot_id",
        *_reply_columns(SNAPSHOT, failure_reason),
        F.coalesce(successful_load["records"], F.lit(0)).alias("rows_loaded"),
        F.coalesce(
            successful_load["records"],
            F.col("last_load.records"),
            F.lit(initial_row_count),
        ).alias("table_rows"),
    )


def serve_window_requests(
    requests: DataFrame,
    service: Service,
    answers_path: str,
    warehouse: Warehouse,
    load_id: str | None = None,
) -> DataFrame:
    """Validate each window request, fetch its sites, append their headers and details, and build a reply.

    Each request is loaded as a unit: if any of its responses is missing or invalid, none of them is
    loaded. Other requests are unaffected. Raw responses are saved without auth headers to the
    new directory ``answers_path``.

    Returns one row per request with its reply and number of ``calls``.
    """
    responses_df = fetch_windows(requests, service, answers_path)
    with staged(
        validate_responses(
            repartition_small_scan(responses_df), WINDOW, warehouse.settings.environment
        ).drop("body")
    ) as validated_df:
        outcomes_df = materialize(
            validated_df.groupBy("request_id").agg(
                _first_error("site_id").alias("failure"), F.count("*").alias("calls")
            )
        )
        calls_df = skew_join(
            validated_df, outcomes_df.dropna().drop("calls"), "request_id", "left"
        )
        is_loaded = F.col("failure").isNull()
        flagged_df = calls_df.withColumn(
            "fault", F.coalesce("fault", F.when(~is_loaded, WITHHELD))
        )
        dfs_by_table = {
            spec: extract_valid_rows(flagged_df, spec, "response_id")
            for spec in WINDOW.tables
        }
        dfs_by_table[LOAD_AUDIT] = build_response_audit(flagged_df, WINDOW)
        dfs_by_table[CALL_AUDIT] = _build_call_audit(
            calls_df, WINDOW, "response_id", is_loaded
        )
        warehouse.append_all(dfs_by_table, load_id)

    failure_reason = F.coalesce(
        "refusal", F.when(F.col("calls").isNull(), NO_RESPONSE), "failure"
    )
    results_df = validate_requests(requests, WINDOW).join(
        outcomes_df, "request_id", "left"
    )
    return results_df.select(
        "request_id",
        *_reply_columns(WINDOW, failure_reason),
        F.coalesce("calls", F.lit(0)).alias("calls"),
    )


def _first_error(order_col: str) -> Column:
    """Return an aggregate for the first invalid row's ``fault``, ordered by the nullable column ``order_col``."""
    return F.min(F.when(~is_valid_response(), F.struct(order_col, "fault")))["fault"]


def _build_call_audit(
    calls_df: DataFrame, feed: Feed, run_id_col: str, is_loaded: Column
) -> DataFrame:
    return calls_df.withColumns(
        {"feed": F.lit(feed.name), "run_id": F.col(run_id_col), "is_loaded": is_loaded}
    )


def _reply_columns(feed: Feed, failure_reason: Column) -> list[Column]:
    status = F.when(failure_reason.isNull(), HTTPStatus.OK.value).otherwise(
        HTTPStatus.INTERNAL_SERVER_ERROR.value
    )
    return [
        status.alias("status_code"),
        error_text(feed, failure_reason),
        reply_json(feed, failure_reason).alias("reply"),
    ]
