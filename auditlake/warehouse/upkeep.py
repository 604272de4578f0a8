"""Table maintenance: retention, compaction and clustering.

Every job is safe to interrupt and rerun, and the old rows stay readable until it finishes.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import as_utc, day_order, utc_day
from auditlake.operators.grouping import aggregate_with_bounded_partitions
from auditlake.operators.joins import skew_join
from auditlake.schemas import DETAILS, HEADERS, SUMMARY
from auditlake.scratch import materialize, staged
from auditlake.settings import validate_retention
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.table import StoredTable

_OBSERVATION_KEYS = ("observation_id", "environment")


def first_retained_day(retention_days: int, clock: datetime | None = None) -> date:
    """Return the retention cutoff as a UTC date. That day and all later days are retained in full."""
    validate_retention(retention_days)
    return as_utc(clock).date() - timedelta(days=retention_days)


def summarize_day_partitions(headers: StoredTable) -> DataFrame:
    """Return the row count, observation count and time range of each daily header partition."""
    return (
        headers.spark.table(headers.name)
        .groupBy("observation_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("observation_id").alias("n_observations"),
            F.min("observation_date").alias("first_observation"),
            F.max("observation_date").alias("last_observation"),
        )
    )


def drop_expired_partitions(
    table: StoredTable,
    retention_days: int,
    clock: datetime | None = None,
    free_storage: bool = True,
) -> list[str]:
    """Drop the daily partitions before the retention cutoff and return their values. No rows are read or rewritten.

    ``free_storage`` deletes their files if this run wrote them. Files from earlier runs are only detached
    and are listed by :meth:`~auditlake.warehouse.catalog.Warehouse.retired_folders`.
    """
    cutoff_day = first_retained_day(retention_days, clock).isoformat()
    expired_days = [
        day for day in table.partitions() if day_order(day) < day_order(cutoff_day)
    ]
    if expired_days:
        table.drop_partitions(expired_days)
    if free_storage:
        table.remove_own_retired_folders()
    return expired_days


def purge_expired_answers(
    details: StoredTable,
    headers: DataFrame,
    retention_days: int,
    clock: datetime | None = None,
) -> DataFrame:
    """Delete answers whose headers have all expired, and return row counts by outcome.

    Answers without a header are kept, because it may arrive late. Run this before :func:`drop_expired_partitions`,
    which removes the only record of an answer's age. Only loads containing expired answers are rewritten.
    """
    with staged(_retention_outcomes(headers, retention_days, clock)) as outcomes_df:

        def aggregate_by_outcome(*aggregates: Column) -> DataFrame:
            df = skew_join(
                details.rows().groupBy(*_OBSERVATION_KEYS).count(),
                outcomes_df,
                _OBSERVATION_KEYS,
                "left",
            )
            return (
                df.fillna({"outcome": "no_header"})
                .groupBy("environment", "outcome")
                .agg(*aggregates)
            )

        observation_count = F.count("observation_id").alias("n_observations")
        before_df = materialize(
            aggregate_by_outcome(F.sum("count").alias("rows_before"), observation_count)
        )
        details.delete_matching(
            outcomes_df.where(F.col("outcome") == "purged"), _OBSERVATION_KEYS
        )
        after_df = aggregate_by_outcome(F.sum("count").alias("rows_after"))
        return materialize(
            before_df.join(after_df, ["environment", "outcome"], "left").fillna(
                {"rows_after": 0}
            )
        )


def apply_retention(
    warehouse: Warehouse,
    retention_days: int,
    clock: datetime | None = None,
    free_storage: bool = False,
) -> DataFrame:
    """Purge expired answers and headers, and return before and after row counts per table and environment.

    ``rows_in_files`` counts the rows in all of a table's files still in storage, referenced or not. With
    ``free_storage``, unreferenced folders are deleted if this process wrote them. Folders from other runs
    are never deleted: they remain in that count and in ``Warehouse.retired_folders``.
    """
    validate_retention(retention_days)
    tables = headers, details, _ = [
        warehouse.table(spec) for spec in (HEADERS, DETAILS, SUMMARY)
    ]

    def count_rows(
        alias: str, read_rows: Callable[[StoredTable], DataFrame]
    ) -> DataFrame:
        dfs = [
            read_rows(table).select(
                F.lit(table.spec.name).alias("table_name"), "environment"
            )
            for table in tables
        ]
        return (
            reduce(DataFrame.union, dfs)
            .groupBy("table_name", "environment")
            .agg(F.count("*").alias(alias))
        )

    report_df = materialize(count_rows("rows_before", StoredTable.rows))
    with staged(
        _retention_outcomes(headers.rows(), retention_days, clock).where(
            "outcome = 'purged'"
        )
    ) as expired_df:
        details.delete_matching(expired_df, _OBSERVATION_KEYS)
    drop_expired_partitions(headers, retention_days, clock, free_storage=False)
    if free_storage:
        warehouse.remove_own_retired_folders()
    for alias, read_rows in (
        ("rows_after", StoredTable.rows),
        ("rows_in_files", StoredTable.rows_in_storage),
    ):
        report_df = report_df.join(
            count_rows(alias, read_rows), ["table_name", "environment"], "left"
        )
    return materialize(report_df.fillna(0))


def _retention_outcomes(
    headers: DataFrame, retention_days: int, clock: datetime | None
) -> DataFrame:
    is_expired = utc_day(F.max("observation_date")) < F.lit(
        first_retained_day(retention_days, clock)
    )
    return headers.groupBy(*_OBSERVATION_KEYS).agg(
        F.when(is_expired, "purged").otherwise("kept").alias("outcome")
    )


def deduplicate_table(table: StoredTable) -> DataFrame:
    """Remove duplicate rows and return deduplication statistics per environment.

    Only partitions containing duplicates are rewritten. The lineage column ``response_id``, if present, is
    excluded from the comparison, and its lowest value is kept. Rows are aggregated in partitions of bounded
    size, so no task has to hold every row of its input files.
    """
    lineage_cols = [column for column in table.spec.columns if column == "response_id"]
    keys = [column for column in table.spec.columns if column not in lineage_cols]
    aggregates = [
        F.count("*").alias("copies"),
        *[F.min(column).alias(column) for column in lineage_cols],
    ]
    with staged(
        aggregate_with_bounded_partitions(
            table.rows(), keys, aggregates, rows_per_task=None
        )
    ) as deduped_df:
        duplicates_df = deduped_df.where(F.col("copies") > 1)
        if not table.spec.partitioning:
            if not duplicates_df.isEmpty():
                table.replace(deduped_df)
        elif affected_partitions := table.partitions_of(duplicates_df):
            table.replace(
                table.spec.partitioning.only(deduped_df, affected_partitions),
                affected_partitions,
            )

        before_df = deduped_df.groupBy("environment").agg(
            F.sum("copies").alias("rows_before"),
            F.count_if(F.col("copies") > 1).alias("repeated_rows"),
            F.max("copies").alias("max_copies"),
        )
        after_df = (
            table.rows().groupBy("environment").agg(F.count("*").alias("rows_after"))
        )
        report_df = before_df.join(after_df, "environment").withColumn(
            "table_name", F.lit(table.spec.name)
        )
        return materialize(
            report_df.select(
                "table_name",
                "environment",
                "rows_before",
                "rows_after",
                "repeated_rows",
                "max_copies",
            )
        )


def merge_small_files(
    table: StoredTable, min_files: int = 16, small_file_bytes: int = 8 << 20
) -> None:
    """Compact partitions made up of many small files. An unpartitioned table is treated as one partition."""
    partitioning = table.spec.partitioning
    partition_col = F.expr(
        f"string({partitioning.column})" if partitioning else "''"
    ).alias("partition")
    fragmented_df = (
        table.spark.table(table.name)
        .select(partition_col, "_metadata.file_name", "_metadata.file_size")
        .distinct()
        .groupBy("partition")
        .agg(
            (
                (F.count("*") >= min_files) & (F.avg("file_size") < small_file_bytes)
            ).alias("is_crumbled")
        )
        .where("is_crumbled")
    )
    if partitions := {row["partition"] for row in fragmented_df.collect()}:
        if partitioning:
            table.commit_replace(table.draft(table.rows(partitions)), partitions)
        else:
            table.replace(table.rows().hint("rebalance"))


def write_clustered(table: StoredTable, rows: DataFrame | None = None) -> None:
    """Overwrite a table with ``rows`` (its current rows by default), giving each file its own key range.

    Every write sorts within its files, but key ranges overlap across loads. After this
    rewrite, a lookup on the clustering columns can skip all but a few files.
    """
    table.commit_replace(
        table.draft(table.rows() if rows is None else rows, by_range=True), None
    )


def cluster_ranges(table: StoredTable) -> DataFrame:
    """Group by the first clustering column and return the row count and the range of the second."""
    first_key, *other_keys = table.spec.cluster_by
    second_key = F.col(other_keys[0]) if other_keys else F.lit(None).cast("bigint")
    return (
        table.rows()
        .groupBy(
            F.lit(table.spec.name).alias("table_name"),
            F.col(first_key).alias("first_key"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min(second_key).alias("min_second_key"),
            F.max(second_key).alias("max_second_key"),
        )
    )
