"""Audit activity reports: checklist usage, auditor behaviour and data entry lag."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.audits import Audits, join_headers
from auditlake.functions.text import normalized
from auditlake.functions.times import (
    HOUR,
    elapsed_micros,
    timestamp_or_now,
    to_micros,
    shift_timestamp,
    time_bucket,
    utc_day,
    utc_month,
)
from auditlake.operators.joins import skew_join
from auditlake.operators.ordered import (
    value_distribution,
    top_n_per_group,
    median_of_distribution,
    with_value_as_of,
)
from auditlake.reports import standard
from auditlake.scratch import materialize


def normalized_auditor_email() -> Column:
    """Return the header author's email address, normalized for whitespace and ASCII case."""
    return normalized("updated_by_email")


def entry_lag_hours() -> Column:
    """Return the hours between an observation and its header entry, negative if entered in advance."""
    return elapsed_micros("observation_date", "last_updated") / to_micros(HOUR)


def accredited_site_activity(
    audits: Audits, clock: datetime | None = None
) -> DataFrame:
    """Summarize published checklists and their recent usage per accredited site and licensed program."""
    enrolment_keys = ["site_id", "program_id"]
    accredited_sites = standard.accredited_sites(audits).select("site_id").distinct()
    licensed_enrolments = (
        standard.licensed_enrolments(audits).select(*enrolment_keys).dropna().distinct()
    )
    published_tracers = (
        standard.active_tracers(audits).select(*enrolment_keys, "tracer_id").distinct()
    )
    tracer_counts = published_tracers.groupBy(*enrolment_keys).agg(
        F.count("*").alias("active_tracers")
    )
    recent_usage = (
        skew_join(
            standard.recent_observations(audits, clock),
            published_tracers,
            ["site_id", "tracer_id"],
        )
        .groupBy(*enrolment_keys)
        .agg(
            F.count_distinct("tracer_id").alias("tracers_used"),
            F.count_distinct("observation_id").alias("recent_observations"),
            F.max("observation_date").alias("latest_observation"),
        )
    )
    return (
        licensed_enrolments.join(tracer_counts, enrolment_keys, "left")
        .join(recent_usage, enrolment_keys, "left")
        .join(accredited_sites, "site_id", "semi")
        .fillna(0, ["active_tracers", "tracers_used", "recent_observations"])
    )


def overdue_tracers(
    audits: Audits, clock: datetime | None = None, idle: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return currently published checklists that their site has not used within ``idle``."""
    now = timestamp_or_now(clock)
    tracer_keys = ["site_id", "tracer_id"]
    last_used = F.col("last_used_at")
    latest_usage = (
        audits.headers.where(F.col("observation_date") <= now)
        .groupBy(*tracer_keys)
        .agg(F.max("observation_date").alias("last_used_at"))
    )
    return (
        audits.current_tracers.where(F.col("tracer_status") == standard.PUBLISHED)
        .join(latest_usage, tracer_keys, "left")
        .where(last_used.isNull() | (last_used < shift_timestamp(now, -idle)))
        .select(*tracer_keys, "program_id", "tracer_name", last_used)
        .withColumn("idle_days", F.datediff(utc_day(now), utc_day(last_used)))
    )


def unpublished_tracer_use(audits: Audits) -> DataFrame:
    """Count observations made while their checklist was unpublished, by site and checklist.

    ``tracer_status`` is the checklist's status as of the observation date. It is null if no
    version of the checklist is known as of that date.
    """
    tracer_keys = ["site_id", "tracer_id"]
    observations = materialize(
        audits.site_headers("tracer_id", "observation_date").drop("observation_id")
    )
    tracer_versions = audits.tracers.withColumnRenamed(
        "last_updated", "observation_date"
    )
    return (
        with_value_as_of(
            observations,
            tracer_versions,
            tracer_keys,
            "observation_date",
            "tracer_status",
        )
        .where(~F.col("tracer_status").eqNullSafe(standard.PUBLISHED))
        .groupBy(*tracer_keys, "tracer_status")
        .agg(
            F.count("*").alias("observations"), *standard.observation_date_range_aggs()
        )
    )


def auditor_leniency(audits: Audits) -> DataFrame:
    """Compare each auditor's findings with the number expected from other auditors on the same checks.

    The expected failure rate is that of other auditors for the same question and site, so a
    ``finding_ratio`` well below 1 suggests leniency rather than an easy assignment. Questions that
    no other auditor checked at the site have no baseline and are excluded.
    """
    question_keys = ["site_id", "question_id"]
    auditor_counts = materialize(
        join_headers(
            audits.checks,
            audits.site_headers("updated_by_email").withColumn(
                "auditor", normalized_auditor_email()
            ),
        )
        .where("auditor IS NOT NULL")
        .groupBy(*question_keys, "auditor")
        .agg(F.count("*").alias("checks"), F.count_if("failed").alias("findings"))
    )
    totals = auditor_counts.groupBy(*question_keys).agg(
        F.sum("checks").alias("all_checks"), F.sum("findings").alias("all_findings")
    )
    return (
        skew_join(auditor_counts, totals, question_keys)
        .where("all_checks > checks")
        .groupBy("auditor")
        .agg(
            F.sum("checks").alias("checks"),
            F.sum("findings").alias("findings"),
            F.expr(
                "sum(checks * ((all_findings - findings) / (all_checks - checks)))"
            ).alias("expected_findings"),
        )
        .withColumn("finding_ratio", F.try_divide("findings", "expected_findings"))
    )


def auditor_rounds(audits: Audits, max_pause: timedelta = HOUR) -> DataFrame:
    """Sessionize observations into rounds per auditor and site, splitting on gaps longer than ``max_pause``.

    Observations in the same ``max_pause``-wide time bucket always share a round, so the window
    sorts only one row per bucket, even for a high-volume shared account.
    """
    partition_keys = ["auditor", "site_id"]
    time_range_aggs = [
        F.min("round_start").alias("round_start"),
        F.max("round_end").alias("round_end"),
    ]
    tracer_usage = (
        audits.site_headers("tracer_id", "observation_date", "updated_by_email")
        .withColumn("auditor", normalized_auditor_email())
        .where(F.col("auditor").isNotNull())
        .groupBy(
            *partition_keys,
            time_bucket("observation_date", max_pause).alias("slot"),
            "tracer_id",
        )
        .agg(
            F.min("observation_date").alias("round_start"),
            F.max("observation_date").alias("round_end"),
            F.count("*").alias("observations"),
        )
    )
    bucket_window = Window.partitionBy(*partition_keys).orderBy("slot")
    gap_micros = elapsed_micros(F.lag("round_end").over(bucket_window), "round_start")
    sessionized_buckets = (
        tracer_usage.groupBy(*partition_keys, "slot")
        .agg(*time_range_aggs)
        .withColumn("after_pause", gap_micros > to_micros(max_pause))
        .select(
            *partition_keys,
            "slot",
            F.count_if("after_pause").over(bucket_window).alias("pauses"),
        )
    )
    return (
        tracer_usage.join(sessionized_buckets, [*partition_keys, "slot"])
        .groupBy(*partition_keys, "pauses")
        .agg(
            *time_range_aggs,
            F.sum("observations").alias("observations"),
            F.count_distinct("tracer_id").alias("tracers"),
        )
        .drop("pauses")
    )


def late_entry_report(audits: Audits) -> DataFrame:
    """Summarize the lag between each observation and its first entry, per site and month.

    ``entered_late`` counts observations entered too late to ever appear in the recent observations.
    """
    group_keys = ["site_id", "month"]
    lag = F.col("lag")
    first_entries = (
        audits.headers.where(F.col("site_id").isNotNull())
        .groupBy("site_id", "observation_id")
        .agg(F.min(F.struct("last_updated", "observation_date")).alias("entry"))
        .select("site_id", "entry.*")
        .select(
            "site_id",
            utc_month("observation_date").alias("month"),
            entry_lag_hours().alias("lag"),
        )
    )

    def count_entries_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("equal")).otherwise(0))

    return (
        value_distribution(
            first_entries, group_keys, "lag", bucket_width=timedelta(seconds=10) / HOUR
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("equal").alias("observations"),
            count_entries_if(lag > standard.RECENT_PERIOD / HOUR).alias("entered_late"),
            count_entries_if(lag < 0).alias("entered_early"),
            median_of_distribution("lag").alias("median_lag_hours"),
            F.max(lag).alias("max_lag_hours"),
        )
    )


def review_sample(
    audits: Audits, per_site: int = 5, seed: str = "review-1:"
) -> DataFrame:
    """Sample observations for review, stratified by site, with weights that scale to the site's total.

    The sample takes the lowest SHA-256 hashes of the seed followed by the observation id, so it
    can be reproduced without Spark.
    """
    sample_hash = F.sha2(
        F.concat(F.lit(seed), F.col("observation_id").cast("string")), 256
    )
    hashed_headers = audits.site_headers("observation_date").withColumn(
        "ticket", sample_hash
    )
    population_sizes = hashed_headers.groupBy("site_id").agg(
        F.count("*").alias("population")
    )
    return (
        top_n_per_group(hashed_headers, ["site_id"], ["ticket"], per_site, "draw")
        .join(population_sizes, "site_id")
        .select("site_id", "draw", "observation_id", "observation_date", "population")
        .withColumn(
            "weight", F.col("population") / F.least("population", F.lit(per_site))
        )
    )
