"""Warehouse setup and maintenance jobs, demonstrated on a stored copy of a data folder's tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.plans.context import (
    CLOCK,
    load_tables,
    new_warehouse,
    read_production_audits,
    table,
)
from auditlake.schemas import (
    DETAILS,
    HEADERS,
    PROGRAMS,
    SITES,
    STORED_TABLES,
    SUMMARY,
    TRACERS,
    TableSpec,
)
from auditlake.scratch import materialize, create_scratch_folder
from auditlake.session import run_concurrently
from auditlake.settings import ENVIRONMENTS
from auditlake.warehouse import export, upkeep
from auditlake.warehouse.table import StoredTable


def warehouse_setup(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Create the tables and views, load data, rerun setup and describe every table column."""
    warehouse = new_warehouse(spark)
    warehouse.set_up(clock)
    load_tables(warehouse, data_dir, *STORED_TABLES)
    reopened_warehouse = warehouse.reopened()
    reopened_warehouse.set_up(clock)
    return reopened_warehouse.describe_tables()


def environment_views(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Publish every environment's views over empty tables, load data and count the rows in each view."""
    warehouse = new_warehouse(spark)
    for environment in ENVIRONMENTS:
        warehouse.publish_views(environment, clock)
    load_tables(warehouse, data_dir, PROGRAMS, SITES, TRACERS, SUMMARY, HEADERS)
    return warehouse.describe_views(ENVIRONMENTS)


def partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headers partitioned by day and summarize the partitions."""
    return upkeep.summarize_day_partitions(_stored(spark, data_dir, HEADERS))


def partition_expiry(
    spark: SparkSession,
    data_dir: str,
    retention_days: int = 90,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return the row count of each header partition before and after applying the retention policy."""
    cutoff_day = upkeep.first_retained_day(retention_days, clock)
    headers = _stored(spark, data_dir, HEADERS)

    def count_rows_per_day(alias: str) -> DataFrame:
        return upkeep.summarize_day_partitions(headers).select(
            "observation_day", F.col("n_rows").alias(alias)
        )

    counts_before = materialize(count_rows_per_day("rows_before"))
    upkeep.drop_expired_partitions(headers, retention_days, clock)
    return (
        counts_before.withColumn("expired", F.col("observation_day") < cutoff_day)
        .join(count_rows_per_day("rows_after"), "observation_day", "left")
        .fillna({"rows_after": 0})
    )


def bounded_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = datetime(2023, 12, 15, 6, tzinfo=UTC),
    end: datetime | None = datetime(2024, 1, 15, 18, tzinfo=UTC),
) -> DataFrame:
    """Write the headers partitioned by day and read a time range using partition pruning."""
    return _stored(spark, data_dir, HEADERS).between(start, end)


def clustered_write(
    spark: SparkSession, data_dir: str, **clustering: Sequence[str]
) -> DataFrame:
    """Write four clustered tables and summarize them by their clustering columns.

    Pass a table name as a keyword to override its clustering with 1 to 4 columns; any other list is rejected.
    """
    warehouse = new_warehouse(spark, clustering=clustering)

    def cluster_table(spec: TableSpec) -> DataFrame:
        upkeep.write_clustered(warehouse.table(spec), table(spark, data_dir, spec))
        return upkeep.cluster_ranges(warehouse.table(spec))

    return reduce(
        DataFrame.union,
        run_concurrently(spark, cluster_table, (HEADERS, TRACERS, SITES, PROGRAMS)),
    )


def duplicate_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the header and detail tables and report the duplicate counts."""

    def deduplicate(spec: TableSpec) -> DataFrame:
        return upkeep.deduplicate_table(_stored(spark, data_dir, spec))

    return reduce(
        DataFrame.union, run_concurrently(spark, deduplicate, (HEADERS, DETAILS))
    )


def expired_answer_purge(
    spark: SparkSession,
    data_dir: str,
    retention_days: int = 90,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Purge the answers of expired observations and report row counts by outcome."""
    details = _stored(spark, data_dir, DETAILS)
    headers = table(spark, data_dir, HEADERS)
    return upkeep.purge_expired_answers(details, headers, retention_days, clock)


def retention_reclaim(
    spark: SparkSession,
    data_dir: str,
    retention_days: int = 90,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Load three tables, overwrite the summary, reopen the warehouse, apply retention and reclaim storage.

    All unreferenced data can be deleted here because the current process wrote it.
    """
    warehouse = load_tables(new_warehouse(spark), data_dir, HEADERS, DETAILS, SUMMARY)
    warehouse.table(SUMMARY).replace(warehouse.read(SUMMARY))
    return upkeep.apply_retention(
        warehouse.reopened(), retention_days, clock, free_storage=True
    )


def observation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each observation with its answers as JSON, and read the files back."""
    path = create_scratch_folder(spark, "export").path
    export.write_documents(
        export.observation_documents(read_production_audits(spark, data_dir)), path
    )
    return export.read_documents(spark, path)


def _stored(spark: SparkSession, data_dir: str, spec: TableSpec) -> StoredTable:
    return load_tables(new_warehouse(spark), data_dir, spec).table(spec)
