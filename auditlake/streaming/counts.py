"""Observation counts updated incrementally from the header stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.audits import Audits
from auditlake.functions.times import (
    DAY,
    WEEK,
    shift_timestamp,
    utc_day,
    utc_midnight,
    utc_week,
)
from auditlake.operators.joins import skew_join
from auditlake.reports import standard
from auditlake.schemas import (
    Field,
    Partitioning,
    TableSpec,
    id_block_partitioning,
    required,
)
from auditlake.scratch import staged
from auditlake.streaming.runner import start_stream
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.commits import LoadId

OBSERVATION_OCCURRENCES = TableSpec(
    "observation_sightings",
    (
        required("site_id", "bigint"),
        required("observation_id", "bigint"),
        required("observation_date", "timestamp"),
    ),
    id_block_partitioning("observation_id"),
)

RECENT_COUNTS = TableSpec(
    "recent_counts",
    (
        required("site_id", "bigint"),
        required("window_start", "timestamp"),
        required("window_end", "timestamp"),
        required("observations", "bigint"),
        required("latest_observation", "timestamp"),
    ),
    Partitioning("week", "date", "window_start", utc_week),
    cluster_by=("site_id", "window_start"),
)

PROGRAM_REPORT = TableSpec(
    "program_report",
    (
        required("program_id", "bigint"),
        required("program_name", "string"),
        required("total_sites", "bigint"),
        required("total_observations", "bigint"),
        Field("earliest_observation", "timestamp"),
        Field("latest_observation", "timestamp"),
    ),
)

COUNTED_OBSERVATIONS = TableSpec(
    "credited_observations",
    (required("program_id", "bigint"), required("observation_id", "bigint")),
    id_block_partitioning("observation_id"),
)


def sliding_counts(occurrences: DataFrame, window_days: int = WEEK.days) -> DataFrame:
    """Count distinct observations per site in sliding windows of ``window_days`` starting at each UTC midnight.

    An observation is counted only on its first day within each window. This makes the counts
    additive, so daily totals can be exploded across windows instead of individual observations.
    """
    day, window_start = F.col("day"), F.col("start")
    first_window_start = F.date_sub(day, window_days - 1)
    previous_day = F.lag(day).over(
        Window.partitionBy("site_id", "observation_id").orderBy(day)
    )
    return (
        occurrences.groupBy(
            "site_id", "observation_id", utc_day("observation_date").alias("day")
        )
        .agg(F.max("observation_date").alias("latest"))
        .withColumn(
            "new_from", F.greatest(first_window_start, F.date_add(previous_day, 1))
        )
        .groupBy("site_id", day, "new_from")
        .agg(F.count("*").alias("seen"), F.max("latest").alias("latest"))
        .withColumn(
            "start",
            F.explode(
                F.array(*[F.date_sub(day, offset) for offset in range(window_days)])
            ),
        )
        .groupBy(
            "site_id",
            utc_midnight(window_start).alias("window_start"),
            utc_midnight(F.date_add(window_start, window_days)).alias("window_end"),
        )
        .agg(
            F.sum(F.when(window_start >= F.col("new_from"), F.col("seen"))).alias(
                "observations"
            ),
            F.max("latest").alias("latest_observation"),
        )
    )


def keep_recent_counts(
    headers: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain seven-day sliding window counts per site.

    Each batch recounts only its own observations, adding their new contribution and subtracting the
    previous one. Counts are committed first, so a replayed batch never sees its own occurrences.
    """
    occurrences_table = warehouse.table(OBSERVATION_OCCURRENCES)
    counts_table = warehouse.table(RECENT_COUNTS)
    window_start_bounds = F.array(
        "observation_date", shift_timestamp("observation_date", DAY - WEEK)
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        affected_weeks = counts_table.partitions_of(
            batch.select(F.explode(window_start_bounds).alias("window_start"))
        )
        prior_occurrences = occurrences_table.matching(batch)
        updated_counts = (
            counts_table.rows(affected_weeks)
            .union(sliding_counts(batch.unionByName(prior_occurrences)))
            .union(
                sliding_counts(prior_occurrences).withColumn(
                    "observations", -F.col("observations")
                )
            )
            .groupBy("site_id", "window_start", "window_end")
            .agg(
                F.sum("observations").alias("observations"),
                F.max("latest_observation").alias("latest_observation"),
            )
        )
        counts_table.replace(
            RECENT_COUNTS.partitioning.only(updated_counts, affected_weeks),
            affected_weeks,
            load_id,
        )
        occurrences_table.append(batch.distinct(), load_id)

    stream = _observation_occurrences(headers, warehouse.settings.environment)
    return start_stream(stream, warehouse, "recent_counts", process_batch, interval)


def keep_program_report(
    headers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    audits: Audits | None = None,
) -> StreamingQuery:
    """Incrementally update the program report with each batch.

    Programs and enrolments come from ``audits``, which defaults to the warehouse's data. They are
    assumed to be static: enrolment changes are not applied to observations from earlier batches.

    The job tracks which observations have been counted for each program. The report is committed
    first, so a replayed batch never mistakes its own observations for previously counted ones.
    """
    audits = audits or Audits(warehouse.read, warehouse.settings.environment)
    report_table = warehouse.table(PROGRAM_REPORT)
    counted_table = warehouse.table(COUNTED_OBSERVATIONS)

    def update_report(increments: DataFrame, load_id: LoadId) -> None:
        current_totals = (
            report_table.rows().drop("program_name", "total_sites").distinct()
        )
        updated_totals = (
            current_totals.unionByName(increments.select(current_totals.columns))
            .groupBy("program_id")
            .agg(
                F.sum("total_observations").alias("total_observations"),
                *standard.merged_date_range_aggs(),
            )
        )
        report_table.replace(
            standard.build_program_report(audits, updated_totals), load_id=load_id
        )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        already_counted = counted_table.matching(batch).withColumn(
            "total_observations", F.lit(0)
        )
        program_observations = (
            skew_join(batch, audits.enrolments, "site_id")
            .groupBy(*COUNTED_OBSERVATIONS.columns)
            .agg(*standard.observation_date_range_aggs())
            .join(already_counted, COUNTED_OBSERVATIONS.columns, "left")
            .fillna({"total_observations": 1})
        )
        with staged(program_observations) as increments:
            update_report(increments, load_id)
            counted_table.append(
                increments.where(F.col("total_observations") == 1), load_id
            )

    update_report(report_table.rows().where(F.lit(False)), "before-first-batch")
    return start_stream(
        _observation_occurrences(headers, audits.environment),
        warehouse,
        "program_report",
        process_batch,
        interval,
    )


def _observation_occurrences(headers: DataFrame, environment: str) -> DataFrame:
    return standard.observation_occurrences(Audits(lambda spec: headers, environment))
