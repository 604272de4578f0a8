"""Entry points that run each report on the production records in a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditlake.plans.context import (
    CLOCK,
    new_warehouse,
    read_production_audits,
    responses,
)
from auditlake.reports import (
    activity,
    compliance,
    estimates,
    history,
    identity,
    questions,
    standard,
)
from auditlake.reports.answer_facts import ANSWER_FACTS, build_answer_facts
from auditlake.schemas import CONFIG_DOCUMENTS
from auditlake.sources.data_folder import DataFolder
from auditlake.sources.envelopes import MASTER, SNAPSHOT


def active_tracers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published tracers."""
    return standard.active_tracers(read_production_audits(spark, data_dir))


def recent_observations(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return observation headers dated no more than seven days before ``clock``."""
    return standard.recent_observations(read_production_audits(spark, data_dir), clock)


def accredited_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accredited sites joined to their licensed programs."""
    return standard.accredited_organizations(read_production_audits(spark, data_dir))


def program_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site count, observation count and observation date range per program."""
    return standard.program_summary(read_production_audits(spark, data_dir))


def observation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compliance score for each observation."""
    return compliance.observation_scores(read_production_audits(spark, data_dir))


def program_monthly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly compliance per program."""
    return compliance.program_monthly_compliance(
        read_production_audits(spark, data_dir)
    )


def department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up compliance to every level of each site's department hierarchy."""
    return compliance.department_rollup(read_production_audits(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each organization against all others by tracer category."""
    return compliance.category_scorecard(read_production_audits(spark, data_dir))


def weakest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest-scoring questions per site."""
    return compliance.weakest_questions(read_production_audits(spark, data_dir))


def site_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site among sites of the same type."""
    return compliance.site_peer_ranking(read_production_audits(spark, data_dir))


def compliance_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a site's compliance fell well below its recent baseline."""
    return compliance.compliance_drop_alerts(read_production_audits(spark, data_dir))


def answer_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized fact table of scored answers and read it back."""
    warehouse = new_warehouse(spark)
    build_answer_facts(read_production_audits(spark, data_dir), warehouse)
    return warehouse.read(ANSWER_FACTS)


def finding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure episodes per site and question, from first failure to next pass."""
    return questions.finding_episodes(read_production_audits(spark, data_dir))


def finding_resolution_curve(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Estimate the share of findings still open after each week, by organization type."""
    return questions.finding_resolution_curve(
        read_production_audits(spark, data_dir), clock
    )


def question_cofailure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return question pairs that fail together and may share a root cause."""
    return questions.question_cofailure(read_production_audits(spark, data_dir))


def choice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each option of a multiple-choice question is selected."""
    return questions.choice_distribution(read_production_audits(spark, data_dir))


def accredited_site_activity(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Report whether accredited sites used their licensed programs' tracers in the last week."""
    return activity.accredited_site_activity(
        read_production_audits(spark, data_dir), clock
    )


def overdue_tracers(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return published tracers that were not used in the last 30 days."""
    return activity.overdue_tracers(read_production_audits(spark, data_dir), clock)


def unpublished_tracer_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations that used a tracer while it was unpublished."""
    return activity.unpublished_tracer_use(read_production_audits(spark, data_dir))


def auditor_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each auditor's finding rate with that of peers on the same checks."""
    return activity.auditor_leniency(read_production_audits(spark, data_dir))


def auditor_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each auditor's observations at a site into rounds."""
    return activity.auditor_rounds(read_production_audits(spark, data_dir))


def late_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize observation entry lag by site and month."""
    return activity.late_entry_report(read_production_audits(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five observations per site."""
    return activity.review_sample(read_production_audits(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment changes between snapshots, which an overwrite load would lose."""
    return history.snapshot_changes(responses(spark, data_dir, SNAPSHOT))


def accreditation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each site's accreditation status history and read it back."""
    history_table = new_warehouse(spark).table(history.ACCREDITATION_HISTORY)
    master_responses = responses(spark, data_dir, MASTER)
    history_table.replace(
        history.accreditation_history(
            read_production_audits(spark, data_dir), master_responses
        )
    )
    return history_table.rows()


def header_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by each revision of an observation header."""
    return history.header_revision_log(read_production_audits(spark, data_dir))


def settings_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by each valid settings document."""
    return history.settings_change_log(
        DataFolder(spark, data_dir).read_spread(CONFIG_DOCUMENTS)
    )


def site_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site IDs that refer to the same facility."""
    return identity.site_identity_groups(read_production_audits(spark, data_dir))


def program_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the program summary with approximate distinct observation counts."""
    return estimates.estimated_program_summary(read_production_audits(spark, data_dir))


def distinct_counts_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct counts by day, week and month."""
    warehouse = new_warehouse(spark)
    estimates.build_daily_sketches(read_production_audits(spark, data_dir), warehouse)
    return estimates.distinct_counts_rollup(warehouse.read(estimates.DAILY_SKETCHES))


def entry_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between an observation and its entries and revisions."""
    return estimates.entry_lag_quantiles(read_production_audits(spark, data_dir))
