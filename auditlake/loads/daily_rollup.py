"""Observation counts per day and site, updated incrementally for late-arriving and revised records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import utc_day
from auditlake.operators.versions import get_latest_records
from auditlake.schemas import (
    HEADERS,
    Partitioning,
    TableSpec,
    id_block_partitioning,
    required,
)
from auditlake.warehouse.catalog import Warehouse

DAILY_COUNTS = TableSpec(
    "daily_observation_counts",
    (
        required("observation_day", "date"),
        required("site_id", "bigint"),
        required("observations", "bigint"),
    ),
    Partitioning("day", "date", "observation_day"),
    cluster_by=("site_id",),
)

# The version of each observation that the counts reflect.
COUNTED_HEADERS = TableSpec(
    "counted_headers", HEADERS.fields, id_block_partitioning("observation_id")
)

# Partial counts per ID block, so a day can be re-aggregated without scanning the headers.
BLOCK_COUNTS = TableSpec(
    "daily_counts_by_block",
    (*DAILY_COUNTS.fields, required("header_block", "string")),
    Partitioning("week", "date", "observation_day", lambda day: F.trunc(day, "week")),
)


def refresh_daily_counts(headers: DataFrame, warehouse: Warehouse) -> None:
    """Merge incoming headers and overwrite the daily partitions whose counts change.

    A revision can change an observation's date, which affects both the old and the new day. Those
    days are recomputed rather than adjusted by a delta, and the counted headers are committed last,
    so the refresh is idempotent and safe to retry after an interruption.

    Reads only the blocks containing the incoming IDs and the weeks containing the changed days.
    """
    counted_table, block_table, daily_table = map(
        warehouse.table, (COUNTED_HEADERS, BLOCK_COUNTS, DAILY_COUNTS)
    )
    headers = headers.where(
        F.col("environment") == warehouse.settings.environment
    ).select(HEADERS.columns)
    blocks = counted_table.partitions_of(headers)
    stored_df = counted_table.rows(blocks)
    staging_dir = counted_table.draft(
        get_latest_records(stored_df.union(headers), "observation_id"), blocks
    )
    new_counts_df = _block_counts(counted_table.read_draft(staging_dir))

    changes_df = (
        new_counts_df.union(_block_counts(stored_df))
        .groupBy(new_counts_df.columns)
        .count()
        .where("count = 1")
    )
    if days := daily_table.partitions_of(changes_df):
        weeks = block_table.partitions_of(changes_df)
        other_blocks_df = block_table.rows(weeks).where(
            ~F.col("header_block").isin(blocks)
        )
        block_table.replace(
            other_blocks_df.unionByName(
                BLOCK_COUNTS.partitioning.only(new_counts_df, weeks)
            ),
            weeks,
        )
        grouped_counts = DAILY_COUNTS.partitioning.only(
            block_table.rows(weeks), days
        ).groupBy("observation_day", "site_id")
        daily_table.replace(
            grouped_counts.agg(F.sum("observations").alias("observations")), days
        )
    counted_table.commit_replace(staging_dir, blocks)


def _block_counts(headers: DataFrame) -> DataFrame:
    block = COUNTED_HEADERS.partitioning.value.cast("string")
    return (
        headers.where(F.col("site_id").isNotNull())
        .groupBy(
            utc_day("observation_date").alias("observation_day"),
            "site_id",
            block.alias("header_block"),
        )
        .agg(F.count("*").alias("observations"))
    )
