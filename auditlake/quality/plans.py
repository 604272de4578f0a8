"""Data quality checks on a data folder's responses and stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditlake.functions.times import DAY, as_utc
from auditlake.plans.context import CLOCK, read_production_audits, responses
from auditlake.quality import feeds, tables
from auditlake.sources.data_folder import DataFolder
from auditlake.sources.envelopes import FEEDS, WINDOW


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily volume and its failed responses by error type."""
    return feeds.feed_health_daily(
        {feed: responses(spark, data_dir, feed) for feed in FEEDS}
    )


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site windows that were attempted but never loaded."""
    return feeds.refetch_worklist(responses(spark, data_dir, WINDOW))


def fetch_coverage_gaps(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return each site's unfetched date ranges, from the start of yesterday's month through yesterday."""
    yesterday = as_utc(clock).date() - DAY
    window_responses = responses(spark, data_dir, WINDOW)
    return feeds.fetch_coverage_gaps(
        read_production_audits(spark, data_dir),
        window_responses,
        yesterday.replace(day=1),
        yesterday,
    )


def fetch_yield_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised and duplicate headers fetched each day."""
    return feeds.fetch_yield_daily(
        read_production_audits(spark, data_dir), responses(spark, data_dir, WINDOW)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the source responses."""
    return feeds.schema_drift_report(
        {feed: responses(spark, data_dir, feed) for feed in FEEDS}
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned rows, whose foreign keys have no matching record."""
    return tables.referential_integrity_report(DataFolder(spark, data_dir).read)


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source's reported observation counts against the loaded headers."""
    return tables.summary_reconciliation(read_production_audits(spark, data_dir))


def environment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report master data in other environments that does not match production."""
    return tables.environment_drift(DataFolder(spark, data_dir).read)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and lengths of every stored column."""
    return tables.column_profile(DataFolder(spark, data_dir).read)


def answer_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the answers that cannot be scored or that contradict each other."""
    return tables.answer_rule_violations(read_production_audits(spark, data_dir))
