"""Plans that fit models to the production records in a data directory."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from auditlake.models import (
    accreditation_risk,
    adjusted_scores,
    finding_risk,
    site_clusters,
    themes,
    volume_forecast,
)
from auditlake.plans.context import read_production_audits
from auditlake.scratch import create_scratch_folder


def adjusted_site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site scores adjusted for question difficulty."""
    return adjusted_scores.adjusted_site_scores(read_production_audits(spark, data_dir))


def finding_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on the checks before the cutoff and predict the failure risk of the rest."""
    return finding_risk.backtest(
        read_production_audits(spark, data_dir),
        cutoff,
        create_scratch_folder(spark, "model").path,
    )


def accreditation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each site's risk of conditional or denied accreditation."""
    return accreditation_risk.accreditation_risk(
        read_production_audits(spark, data_dir)
    )


def site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four groups with similar staff training needs."""
    return site_clusters.site_profile_clusters(read_production_audits(spark, data_dir))


def observation_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 1, 8)
) -> DataFrame:
    """Return two weeks of forecast and actual daily observation counts per site."""
    return volume_forecast.observation_volume_forecast(
        read_production_audits(spark, data_dir), first_day
    )


def finding_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring themes in comments on findings, per site and month."""
    return themes.finding_themes(read_production_audits(spark, data_dir))
