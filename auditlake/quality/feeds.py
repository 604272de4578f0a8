"""Feed monitoring: volume, failures, coverage gaps, refetch candidates and schema drift."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.audits import Audits
from auditlake.functions.json_values import type_name
from auditlake.functions.times import DAY, utc_day
from auditlake.schemas import HEADERS
from auditlake.scratch import materialize
from auditlake.sources.envelopes import (
    ERROR_TYPES,
    WINDOW,
    Feed,
    is_valid_response,
    validate_responses,
    raw_records,
    extract_valid_rows,
)


def feed_health_daily(responses_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count responses by outcome and sum their size, per feed and UTC day. Also accepts streaming DataFrames."""
    outcomes = [
        validate_responses(df, feed).select(
            F.lit(feed.name).alias("feed"),
            utc_day("fetched_at").alias("fetch_day"),
            "fault",
            F.coalesce(F.octet_length("body"), F.lit(0)).alias("body_bytes"),
        )
        for feed, df in responses_by_feed.items()
    ]
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("feed", "fetch_day")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_valid_response()).alias("sound_responses"),
            *[
                F.count_if(F.col("fault") == error_type).alias(f"{error_type}_faults")
                for error_type in ERROR_TYPES
            ],
            F.sum("body_bytes").alias("body_bytes"),
        )
    )


def refetch_worklist(window_responses: DataFrame) -> DataFrame:
    """Return the site windows with no valid response, along with the outcome of the last attempt."""
    attempt = F.struct("fetched_at", "response_id", "fault", "http_status")
    window_keys = ("site_id", "from_date", "thru_date")
    return (
        validate_responses(window_responses, WINDOW)
        .groupBy(*window_keys)
        .agg(
            F.bool_or(is_valid_response()).alias("loaded"),
            F.count("*").alias("attempts"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(attempt).alias("last"),
        )
        .where(~F.col("loaded"))
        .select(
            *window_keys,
            "attempts",
            "first_fetched_at",
            *[
                F.col(f"last.{c}").alias(f"last_{c}")
                for c in ("fetched_at", "fault", "http_status")
            ],
        )
    )


def fetch_coverage_gaps(
    audits: Audits, window_responses: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each known site's date ranges within a period that no valid response covered.

    Windows are reduced to the longest one per site and start date, so a site has at most one row
    per day of the period when they are sorted.
    """
    sentinel_date = F.lit(last_day + DAY)
    covered_windows = (
        validate_responses(window_responses, WINDOW)
        .where(is_valid_response())
        .select(
            "site_id",
            _parse_date("from_date").alias("start"),
            _parse_date("thru_date").alias("end"),
        )
        .where(
            (F.col("start") <= F.col("end"))
            & (F.col("start") <= last_day)
            & (F.col("end") >= first_day)
        )
        .withColumn("start", F.greatest("start", F.lit(first_day)))
    )
    # A sentinel window just after the period closes each site's last gap.
    sites = audits.sites.select("site_id").distinct()
    windows = (
        covered_windows.union(sites.select("site_id", sentinel_date, sentinel_date))
        .groupBy("site_id", "start")
        .agg(F.max("end").alias("end"))
        .join(sites, "site_id", "semi")
    )
    preceding_rows = (
        Window.partitionBy("site_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = F.coalesce(
        F.date_add(F.max("end").over(preceding_rows), 1), F.lit(first_day)
    )
    return (
        windows.select(
            "site_id",
            gap_start.alias("gap_start"),
            F.date_sub("start", 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .where(F.col("gap_days") > 0)
    )


def fetch_yield_daily(audits: Audits, window_responses: DataFrame) -> DataFrame:
    """Count the valid headers per fetch day that are new observations, new revisions or duplicates.

    Windows overlap to capture late-arriving data, and an append load stores every duplicate.
    This shows the cost and benefit of the overlap. A version, identified by id and ``last_updated``,
    counts as new on the first day it was fetched, unless it is already stored.
    """
    valid_headers = extract_valid_rows(
        validate_responses(window_responses, WINDOW, audits.environment),
        HEADERS,
        "fetched_at",
    )
    version_keys = ["observation_id", "last_updated"]
    fetched_df = materialize(
        audits.in_environment(valid_headers).select(
            *version_keys, utc_day("fetched_at").alias("fetch_day")
        )
    )

    first_seen_aggs = [
        F.min("fetch_day").alias("fetch_day"),
        F.max("is_stored").alias("is_stored"),
    ]
    stored_df = audits.headers.select(*version_keys, F.lit(True).alias("is_stored"))
    versions = (
        fetched_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*version_keys)
        .agg(*first_seen_aggs)
    )
    observations = versions.groupBy("observation_id").agg(*first_seen_aggs)
    kind = F.col("kind")
    return (
        fetched_df.select("fetch_day", F.lit("row").alias("kind"))
        .union(
            versions.where("is_stored IS NULL").select("fetch_day", F.lit("version"))
        )
        .union(
            observations.where("is_stored IS NULL").select(
                "fetch_day", F.lit("observation")
            )
        )
        .groupBy("fetch_day")
        .agg(
            F.count_if(kind == "row").alias("header_rows"),
            F.count_if(kind == "observation").alias("new_observations"),
            (F.count_if(kind == "version") - F.count_if(kind == "observation")).alias(
                "new_revisions"
            ),
            (F.count_if(kind == "row") - F.count_if(kind == "version")).alias(
                "repeats"
            ),
        )
    )


def schema_drift_report(responses_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report the fields and JSON types observed in records, and whether each field is in the table schema."""
    records = [
        raw_records(df, feed, "response_id", "fetched_at")
        for feed, df in responses_by_feed.items()
    ]
    declared_columns = [
        f"{spec.name}.{column}"
        for feed in responses_by_feed
        for spec in feed.tables
        for column in spec.columns
    ]
    return (
        reduce(DataFrame.union, records)
        .select(
            "table_name",
            "response_id",
            "fetched_at",
            F.explode_outer("fields").alias("field", "value"),
        )
        .where(F.col("field").isNotNull())
        .groupBy("table_name", "field", F.expr(type_name("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("response_id").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn(
            "is_declared",
            F.concat_ws(".", "table_name", "field").isin(declared_columns),
        )
    )


def _parse_date(date_col: str) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd`` or ``MM/dd/yyyy``, returning null if invalid."""
    iso_date = F.regexp_replace(date_col, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    return F.when(
        iso_date.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), iso_date.try_cast("date")
    )
