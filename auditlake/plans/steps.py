"""Individual steps of the loads and reports, for tracing an unexpected result back to its source rows."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_values import DOCUMENT, string_at
from auditlake.functions.times import timestamp_or_now, shift_timestamp
from auditlake.loads.append import append_responses
from auditlake.operators.joins import skew_join
from auditlake.operators.versions import get_latest_records
from auditlake.plans.context import (
    CLOCK,
    load_tables,
    new_warehouse,
    read_production_audits,
    responses,
    table,
)
from auditlake.reports import standard
from auditlake.schemas import (
    HEADERS,
    LOAD_REQUESTS,
    PROGRAMS,
    SITES,
    STORED_TABLES,
    SUMMARY,
    TRACERS,
)
from auditlake.sources.envelopes import (
    MASTER,
    SNAPSHOT,
    WINDOW,
    Feed,
    validate_responses,
    raw_records,
    extract_valid_rows,
)
from auditlake.validation.rules import with_parsed_documents


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's sites and dates, and whether its body is a JSON object."""
    return with_parsed_documents(table(spark, data_dir, LOAD_REQUESTS)).select(
        "request_id",
        F.col(DOCUMENT).isNotNull().alias("is_readable"),
        *[
            F.expr(string_at(key)).alias(key)
            for key in ("site_ids", "from_date", "thru_date")
        ],
    )


def summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw JSON of every record in the parseable summary responses."""
    return _read_raw_records(spark, data_dir, SNAPSHOT).drop("table_name")


def window_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw JSON and target table of every record in the parseable window responses."""
    return _read_raw_records(spark, data_dir, WINDOW)


def typed_summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of the valid summary responses, with their source response id."""
    return extract_valid_rows(
        validate_responses(responses(spark, data_dir, SNAPSHOT), SNAPSHOT),
        SUMMARY,
        "response_id",
    )


def programs_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched programs as they would be stored, with defaults for missing columns."""
    return extract_valid_rows(
        validate_responses(responses(spark, data_dir, MASTER), MASTER),
        PROGRAMS,
        "response_id",
    )


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the six tables, reopen the warehouse, and count each table's columns and rows."""
    warehouse = load_tables(new_warehouse(spark), data_dir, *STORED_TABLES).reopened()
    stored_tables = {spec.name: warehouse.read(spec) for spec in STORED_TABLES}
    table_counts = [
        df.select(F.lit(name), F.lit(len(df.columns)), F.count("*"))
        for name, df in stored_tables.items()
    ]
    return reduce(DataFrame.union, table_counts).toDF(
        "table_name", "n_columns", "n_rows"
    )


def stored_tracers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tracers (checklists) and read them back by qualified table name, as any SQL client would."""
    return spark.table(
        load_tables(new_warehouse(spark), data_dir, TRACERS).table(TRACERS).name
    ).select(TRACERS.columns)


def sites_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fetched site versions and return the resulting table."""
    warehouse = load_tables(new_warehouse(spark), data_dir, SITES)
    append_responses(responses(spark, data_dir, MASTER), MASTER, warehouse)
    return warehouse.read(SITES)


def sites_after_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the sites table with its latest versions and return the result."""
    sites = load_tables(new_warehouse(spark), data_dir, SITES).table(SITES)
    sites.replace(get_latest_records(sites.rows(), "environment", "site_id"))
    return sites.rows()


def production_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows used by the production reports."""
    return read_production_audits(spark, data_dir).summary


def licensed_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows with an active licence."""
    return standard.licensed_enrolments(read_production_audits(spark, data_dir))


def accredited_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site versions whose status is exactly ``Accredited``."""
    return standard.accredited_sites(read_production_audits(spark, data_dir))


def licensed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of every accredited site version with at least one active licence."""
    audits = read_production_audits(spark, data_dir)
    licensed_site_ids = (
        standard.licensed_enrolments(audits).select("site_id").distinct()
    )
    return skew_join(
        standard.accredited_sites(audits), licensed_site_ids, "site_id", "semi"
    ).select(SITES.columns)


def site_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site version to the site's summary rows, before filtering on status and licence."""
    audits = read_production_audits(spark, data_dir)
    return audits.sites.join(audits.summary, "site_id").select(
        "site_id", "accreditation_status", "program_id", "has_active_license"
    )


def enrolment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's registered name alongside the name reported in the summary."""
    audits = read_production_audits(spark, data_dir)
    registered_names = audits.current_sites.select(
        "site_id", F.col("site_name").alias("registered_name")
    )
    reported_names = audits.summary.select(
        "site_id", "program_id", F.col("site_name").alias("reported_name")
    )
    return skew_join(reported_names, registered_names, "site_id")


def scorable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that are eligible for scoring, including duplicates."""
    return read_production_audits(spark, data_dir).scorable_details


def program_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program with the sites attributed to it."""
    return standard.program_sites(read_production_audits(spark, data_dir))


def program_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program with its sites and the observation headers attributed to it."""
    return standard.program_sightings(read_production_audits(spark, data_dir))


def enrolments_per_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summary rows per program id and name, which reveals ids that have multiple names."""
    summary = read_production_audits(spark, data_dir).summary
    return summary.groupBy("program_id", "program_name").agg(
        F.count("*").alias("n_rows")
    )


def tracer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct sites and observations that used each tracer."""
    return (
        read_production_audits(spark, data_dir)
        .headers.groupBy("tracer_id")
        .agg(
            F.count_distinct("site_id").alias("total_sites"),
            F.count_distinct("observation_id").alias("total_observations"),
        )
    )


def site_observation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last observation time of each site."""
    observations = standard.observation_occurrences(
        read_production_audits(spark, data_dir)
    )
    return observations.groupBy("site_id").agg(*standard.observation_date_range_aggs())


def recent_entries(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the headers created or updated in the last seven days, regardless of observation date."""
    cutoff = shift_timestamp(timestamp_or_now(clock), -standard.RECENT_PERIOD)
    return read_production_audits(spark, data_dir).headers.where(
        F.col("last_updated") >= cutoff
    )


def future_observations(
    spark: SparkSession, data_dir: str, clock: datetime | None = CLOCK
) -> DataFrame:
    """Return the headers dated after ``clock``, or after the query time if ``clock`` is ``None``."""
    headers = read_production_audits(spark, data_dir).headers.withColumn(
        "checked_at", timestamp_or_now(clock)
    )
    future_headers = headers.where(F.col("observation_date") > F.col("checked_at"))
    return future_headers.select(
        "observation_id", "site_id", "observation_date", "checked_at"
    )


def recency_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day report's start as of each header's entry time, and whether it included the header."""
    report_start = shift_timestamp("last_updated", -standard.RECENT_PERIOD)
    return read_production_audits(spark, data_dir).headers.select(
        "observation_id",
        "observation_date",
        report_start.alias("report_start"),
        (F.col("observation_date") >= report_start).alias("was_shown"),
    )


def header_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day partition of each header."""
    partitioning = HEADERS.partitioning
    return table(spark, data_dir, HEADERS).select(
        "observation_id",
        partitioning.source,
        partitioning.value.alias(partitioning.column),
    )


def _read_raw_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    records = raw_records(responses(spark, data_dir, feed), feed, "response_id")
    return records.select("response_id", "table_name", "position", "record_json")
