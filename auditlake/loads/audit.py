"""Audit tables and row builders that record the outcome of each load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.schemas import SUMMARY, Field, TableSpec, required
from auditlake.sources.envelopes import (
    SNAPSHOT,
    WINDOW,
    Feed,
    is_valid_response,
    record_count,
)

LOAD_AUDIT = TableSpec(
    "load_audit",
    (
        required("feed", "string"),
        required("run_id", "bigint"),
        required("table_name", "string"),
        required("rows_loaded", "bigint"),
        required("success", "boolean"),
        Field("error", "string"),
    ),
)

# One row per service call. ``run_id`` is the ID of the returned response or snapshot, if any.
CALL_AUDIT = TableSpec(
    "call_audit",
    (
        required("feed", "string"),
        required("request_id", "bigint"),
        Field("site_id", "bigint"),
        Field("run_id", "bigint"),
        Field("fault", "string"),
        required("is_loaded", "boolean"),
    ),
)


def build_response_audit(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Build audit rows for a feed that treats each response as a separate run.

    A valid response produces one row per table it has records for; an invalid one produces a single
    row. A window call with no response uses a hash of its request and site IDs as the run ID.
    """
    if feed == WINDOW:
        validated_df = validated_df.withColumn(
            "response_id",
            F.coalesce("response_id", F.xxhash64("request_id", "site_id")),
        )
    table_entries = F.array(
        *[_audit_entry(spec.name, record_count(spec)) for spec in feed.tables]
    )
    nonempty_entries = F.filter(table_entries, lambda entry: entry["rows_loaded"] > 0)
    return _build_audit_rows(validated_df, feed, "response_id", nonempty_entries)


def summarize_snapshots(validated_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by snapshot: total ``records``, the first invalid response's ``fault``, and any ``extra_aggs``."""
    return validated_df.groupBy("snapshot_id").agg(
        F.sum(record_count(SUMMARY)).alias("records"),
        F.min_by("fault", F.when(~is_valid_response(), F.col("response_id"))).alias(
            "fault"
        ),
        *extra_aggs,
    )


def build_snapshot_audit(snapshot_results_df: DataFrame) -> DataFrame:
    """Build one audit row per snapshot. Empty snapshots are included because they truncate the table."""
    return _build_audit_rows(
        snapshot_results_df,
        SNAPSHOT,
        "snapshot_id",
        F.array(_audit_entry(SUMMARY.name, F.col("records"))),
    )


def _audit_entry(table_name: str, row_count: Column) -> Column:
    return F.struct(
        F.lit(table_name).alias("table_name"),
        row_count.cast("bigint").alias("rows_loaded"),
    )


def _build_audit_rows(
    runs_df: DataFrame, feed: Feed, run_id_col: str, entries: Column
) -> DataFrame:
    return runs_df.select(
        F.lit(feed.name).alias("feed"),
        F.col(run_id_col).alias("run_id"),
        F.inline(
            F.when(is_valid_response(), entries).otherwise(
                F.array(_audit_entry("", F.lit(0)))
            )
        ),
        is_valid_response().alias("success"),
        F.col("fault").alias("error"),
    )
