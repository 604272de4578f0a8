"""The four standard reports and the intermediate DataFrames they are built from."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits
from auditlake.functions.times import WEEK, as_utc
from auditlake.operators.joins import skew_left_join, skew_join

# Status values from the audit service. Matching is case- and whitespace-sensitive.
PUBLISHED = "Published"
ACCREDITED = "Accredited"

RECENT_PERIOD = WEEK


def active_tracers(audits: Audits) -> DataFrame:
    """Return published tracers. Each stored version is filtered independently and duplicates are kept."""
    return audits.tracers.where(F.col("tracer_status") == PUBLISHED)


def recent_observations(audits: Audits, clock: datetime | None = None) -> DataFrame:
    """Return headers dated no more than seven days before ``clock``, including future dates and duplicates."""
    return audits.headers_since(as_utc(clock) - RECENT_PERIOD)


def accredited_sites(audits: Audits) -> DataFrame:
    """Return the site versions with accredited status."""
    return audits.sites.where(F.col("accreditation_status") == ACCREDITED)


def licensed_enrolments(audits: Audits) -> DataFrame:
    """Return summary rows with an active licence. A null licence flag is treated as inactive."""
    return audits.summary.where("has_active_license")


def accredited_organizations(audits: Audits) -> DataFrame:
    """Join each accredited site version to every licensed summary row for that site."""
    sites = accredited_sites(audits)
    summary_columns = ("program_id", "program_name", "observations_found")
    licences = licensed_enrolments(audits).select("site_id", *summary_columns)
    return sites.join(licences, "site_id").select(*sites.columns, *summary_columns)


def program_names(audits: Audits) -> DataFrame:
    """Return distinct ``(program_id, program_name)`` pairs, active or not. Renamed programs have one row per name."""
    return audits.programs.select("program_id", "program_name").distinct()


def observation_occurrences(audits: Audits) -> DataFrame:
    """Return the site ID, observation ID and date of every header version with non-null IDs."""
    return audits.headers.select("site_id", "observation_id", "observation_date").where(
        F.col("site_id").isNotNull() & F.col("observation_id").isNotNull()
    )


def program_sites(audits: Audits) -> DataFrame:
    """Left join programs to their enrolled sites. A program with no sites appears once, with a null site."""
    return skew_left_join(program_names(audits), audits.enrolments, "program_id")


def program_sightings(audits: Audits) -> DataFrame:
    """Return the unaggregated rows for :func:`program_summary`: programs joined to their sites and headers."""
    return skew_left_join(
        program_sites(audits), observation_occurrences(audits), "site_id"
    )


def program_summary(audits: Audits) -> DataFrame:
    """Return distinct site and observation counts and the observation date range per program.

    Observations are attributed to programs by site only, so a site enrolled in two programs
    contributes all its observations to both.

    Joining headers to enrolments would fan out the largest input before a distinct count. Nearly
    all observations belong to a single site, so those are pre-aggregated per site and the counts
    summed. Only multi-site observations are joined individually, which keeps the total exact.
    """
    occurrences = observation_occurrences(audits)
    observations = occurrences.groupBy("observation_id").agg(
        F.min("site_id").alias("site_id"),
        (F.min("site_id") < F.max("site_id")).alias("is_shared"),
    )
    single_site_counts = (
        observations.where("NOT is_shared")
        .groupBy("site_id")
        .agg(F.count("*").alias("own"))
    )
    multi_site_observations = observations.where("is_shared").selectExpr(
        "observation_id", "observation_id AS shared_id"
    )
    date_ranges = (
        skew_join(occurrences, multi_site_observations, "observation_id", "left")
        .groupBy("site_id", "shared_id")
        .agg(*observation_date_range_aggs())
    )
    observation_count = F.coalesce(F.sum("own"), F.lit(0)) + F.count_distinct(
        "shared_id"
    )
    totals = (
        skew_join(
            single_site_counts.unionByName(date_ranges, allowMissingColumns=True),
            audits.enrolments,
            "site_id",
        )
        .groupBy("program_id")
        .agg(observation_count.alias("total_observations"), *merged_date_range_aggs())
    )
    return build_program_report(audits, totals)


def observation_date_range_aggs() -> list[Column]:
    """Return aggregate expressions for the earliest and latest ``observation_date`` in a group."""
    return [
        F.min("observation_date").alias("earliest_observation"),
        F.max("observation_date").alias("latest_observation"),
    ]


def merged_date_range_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial results of :func:`observation_date_range_aggs`."""
    return [
        F.min("earliest_observation").alias("earliest_observation"),
        F.max("latest_observation").alias("latest_observation"),
    ]


def build_program_report(audits: Audits, totals: DataFrame) -> DataFrame:
    """Build the program report from observation totals by ``program_id``, filling missing counts with zero."""
    count_columns = ["total_sites", "total_observations"]
    return (
        program_names(audits)
        .join(
            audits.enrolments.groupBy("program_id").agg(
                F.count("*").alias("total_sites")
            ),
            "program_id",
            "left",
        )
        .join(totals, "program_id", "left")
        .select(
            "program_id",
            "program_name",
            *count_columns,
            "earliest_observation",
            "latest_observation",
        )
        .fillna(0, count_columns)
    )
