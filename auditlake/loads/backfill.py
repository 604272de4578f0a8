"""Resumable backfill of saved window responses, batched by fetch date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.folders import Folder
from auditlake.functions.times import DAY, utc_day, utc_midnight
from auditlake.operators.columns import repartition_small_scan
from auditlake.schemas import DETAILS, HEADERS, Field, TableSpec, required
from auditlake.scratch import staged
from auditlake.session import run_concurrently
from auditlake.sources.envelopes import (
    WINDOW,
    is_valid_response,
    validate_responses,
    extract_valid_rows,
)
from auditlake.warehouse.catalog import Warehouse

RESPONSE_LOG = TableSpec(
    "window_response_log",
    (
        required("response_id", "bigint"),
        required("site_id", "bigint"),
        Field("fetched_at", "timestamp"),
        Field("fault", "string"),
    ),
)

# Records which run first saw each response, so batches stay stable if new data arrives before a restart.
CLAIMED_RESPONSES = TableSpec(
    "backfill_claims",
    (
        required("response_id", "bigint"),
        required("fetch_day", "date"),
        required("claim", "int"),
    ),
)


class Batch(NamedTuple):
    """Identifies the responses claimed by one run for one UTC date of ``fetched_at``."""

    day: date
    claim: int

    @property
    def load_id(self) -> str:
        return f"backfill-{self.day}-{self.claim}"


def build_window_rows_by_table(
    validated_df: DataFrame, *extra_cols: str
) -> dict[TableSpec, DataFrame]:
    """Return the rows to append to each table from validated window responses, in commit order."""
    dfs_by_table = {
        spec: extract_valid_rows(
            validated_df, spec, "response_id", "fetched_at", *extra_cols
        )
        for spec in WINDOW.tables
    }
    return dfs_by_table | {
        RESPONSE_LOG: validated_df.select(*RESPONSE_LOG.columns, *extra_cols)
    }


def claim_pending_batches(responses_df: DataFrame, warehouse: Warehouse) -> list[Batch]:
    """Claim responses that are not yet logged or claimed, and return the pending batches in order."""
    claims_table = warehouse.table(CLAIMED_RESPONSES)
    log_table = warehouse.table(RESPONSE_LOG)
    known_ids_df = (
        claims_table.rows()
        .select("response_id")
        .union(log_table.rows().select("response_id"))
    )
    fetch_days_df = responses_df.select(
        "response_id", utc_day("fetched_at").alias("fetch_day")
    ).dropna()
    with staged(
        fetch_days_df.join(known_ids_df, "response_id", "anti").distinct()
    ) as unclaimed_df:
        if not unclaimed_df.isEmpty():
            claims_table.append(
                unclaimed_df.withColumn("claim", F.lit(claims_table.version + 1))
            )
    batches = claims_table.rows().select("fetch_day", "claim").distinct().collect()
    committed_load_ids = log_table.loads()
    return sorted(
        batch
        for batch in map(Batch._make, batches)
        if batch.load_id not in committed_load_ids
    )


def backfill(
    responses_df: DataFrame,
    warehouse: Warehouse,
    days_per_pass: int = 1,
    should_stop: Callable[[date, TableSpec], bool] = lambda day, spec: False,
) -> bool:
    """Load each response exactly once in daily batches, oldest first. Return whether all batches completed.

    Each batch commits its headers, then its details, then its response log entries, which mark it as
    complete. Each table commits the batch's load ID together with its rows, so a run interrupted between
    two tables resumes at the second. The resumed run's input must include all the original responses.
    Late-arriving responses form a new batch, even if their day has already been loaded.
    ``should_stop`` is checked before every commit.

    If a single day is too small to saturate the cluster, increase ``days_per_pass`` to parse and write
    several days concurrently. Each day still gets its own files and commits.
    """
    for batches in batched(
        claim_pending_batches(responses_df, warehouse), days_per_pass
    ):
        staging_dirs = _stage_batches(responses_df, warehouse, batches)
        while staging_dirs:
            batch, spec = next(iter(staging_dirs))
            if should_stop(batch.day, spec):
                for staging_dir in staging_dirs.values():
                    staging_dir.remove()
                return False
            warehouse.table(spec).commit_append(
                staging_dirs.pop((batch, spec)), batch.load_id
            )
    return True


def stored_totals(warehouse: Warehouse, group_by: Column | str) -> DataFrame:
    """Count logged responses and the rows loaded from them, grouped by a response log column."""
    if not warehouse.settings.track_origin:
        raise ValueError(
            "stored rows can be traced to responses only if track_origin is set"
        )
    log_df = warehouse.read(RESPONSE_LOG)
    for spec in (HEADERS, DETAILS):
        row_counts_df = (
            warehouse.table(spec)
            .rows()
            .groupBy("response_id")
            .agg(F.count("*").alias(spec.name))
        )
        log_df = log_df.join(row_counts_df, "response_id", "left").fillna(
            {spec.name: 0}
        )
    return log_df.groupBy(group_by).agg(
        F.count("*").alias("responses"),
        F.count("fault").alias("refused_responses"),
        F.sum(HEADERS.name).alias("header_rows"),
        F.sum(DETAILS.name).alias("detail_rows"),
        F.max(F.when(is_valid_response(), F.col("fetched_at"))).alias("last_loaded_at"),
    )


def _stage_batches(
    responses_df: DataFrame, warehouse: Warehouse, batches: Sequence[Batch]
) -> dict[tuple[Batch, TableSpec], Folder]:
    """Stage the rows for each uncommitted (batch, table) pair and return the staging directories in commit order."""
    first_day = batches[0].day
    last_day = batches[-1].day
    fetched_at = F.col("fetched_at")
    in_range_df = responses_df.where(
        (fetched_at >= utc_midnight(F.lit(first_day)))
        & (fetched_at < utc_midnight(F.lit(last_day + DAY)))
    )
    claims_df = warehouse.read(CLAIMED_RESPONSES).where(
        F.col("fetch_day").between(first_day, last_day)
    )
    parsed_df = validate_responses(
        repartition_small_scan(in_range_df), WINDOW, warehouse.settings.environment
    ).withColumn("fetch_day", utc_day(fetched_at))

    with staged(
        parsed_df.drop("body").join(claims_df, ["response_id", "fetch_day"])
    ) as validated_df:
        dfs_by_table = build_window_rows_by_table(validated_df, "fetch_day", "claim")

        def stage_batch(task: tuple[Batch, TableSpec]) -> Folder:
            batch, spec = task
            return warehouse.table(spec).draft(
                dfs_by_table[spec].where(
                    f"fetch_day = '{batch.day}' AND claim = {batch.claim}"
                )
            )

        committed_load_ids = {
            spec: warehouse.table(spec).loads() for spec in dfs_by_table
        }
        pending_tasks = [
            (batch, spec)
            for batch in batches
            for spec in dfs_by_table
            if batch.load_id not in committed_load_ids[spec]
        ]
        return dict(
            zip(
                pending_tasks,
                run_concurrently(warehouse.spark, stage_batch, pending_tasks),
            )
        )
