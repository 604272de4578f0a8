"""Streaming jobs that process all available files in a data folder and then stop."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditlake.loads.backfill import stored_totals
from auditlake.loads.merge import CURRENT_HEADERS
from auditlake.plans.context import CLOCK, new_warehouse, read_production_audits
from auditlake.schemas import DETAILS, HEADERS, LOAD_REQUESTS, WINDOW_RESPONSES
from auditlake.sources.data_folder import DataFolder
from auditlake.sources.envelopes import FEEDS
from auditlake.streaming import alerts, closed_days, counts, ingest, monitors


def stream_window_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the window responses and return the stored totals per site."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark, track_origin=True)
    ingest.ingest_windows(source.stream(WINDOW_RESPONSES), warehouse).awaitTermination()
    return stored_totals(warehouse, "site_id")


def stream_current_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each observation in the header stream."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    ingest.keep_current_headers(source.stream(HEADERS), warehouse).awaitTermination()
    return warehouse.read(CURRENT_HEADERS)


def stream_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per site over a sliding seven-day window."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    counts.keep_recent_counts(source.stream(HEADERS), warehouse).awaitTermination()
    return warehouse.read(counts.RECENT_COUNTS)


def stream_program_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the program report incrementally from the header stream."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    audits = read_production_audits(spark, data_dir)
    counts.keep_program_report(
        source.stream(HEADERS), warehouse, audits=audits
    ).awaitTermination()
    return warehouse.read(counts.PROGRAM_REPORT)


def stream_closed_day_counts(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the published daily counts, along with each day's late-arriving headers."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    closed_days.publish_closed_days(
        source.stream(HEADERS), warehouse, clock=clock
    ).awaitTermination()
    return closed_days.published_days(warehouse)


def stream_finding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per failed question whose header has arrived."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    alerts.raise_finding_alerts(
        source.stream(HEADERS), source.stream(DETAILS), warehouse
    ).awaitTermination()
    return warehouse.read(alerts.FINDING_ALERTS)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily feed health report incrementally from the three response streams."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    streams = [source.stream(feed.responses) for feed in FEEDS]
    monitors.track_feed_health(*streams, warehouse).awaitTermination()
    return warehouse.read(monitors.FEED_HEALTH)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive fetch failures for each site."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    monitors.track_outages(
        source.stream(WINDOW_RESPONSES), warehouse
    ).awaitTermination()
    return monitors.outages(warehouse)


def stream_request_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window requests with no successful response in time, treating every deadline as passed."""
    source = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    requests = source.stream(LOAD_REQUESTS)
    responses = source.stream(WINDOW_RESPONSES)
    monitors.track_unanswered_requests(
        requests, responses, warehouse
    ).awaitTermination()
    return monitors.timed_out_requests(warehouse, datetime.max)
