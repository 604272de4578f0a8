"""Predict each site's risk of conditional or denied accreditation from its audit results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits, is_finding, join_headers
from auditlake.functions.text import normalized
from auditlake.models.logistic import LogisticModel, fit_logistic
from auditlake.operators.joins import skew_join
from auditlake.scratch import materialize
from auditlake.session import run_concurrently

AT_RISK = ("conditional", "denied")
NOT_AT_RISK = "accredited"

FEATURES = ("score_gap", "finding_gap", "log_answers")

# Pseudo-count of average answers used to shrink each site's gap features towards 0.
_PRIOR_ANSWERS = 20


def build_site_features(audits: Audits) -> DataFrame:
    """Return each site's label and features comparing its results with the average on the same questions."""
    site_question_stats = materialize(
        join_headers(audits.scored_answers, audits.site_headers())
        .groupBy("site_id", "question_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("numerator") / F.col("denominator")).alias("score"),
            F.count_if(is_finding()).alias("finding"),
        )
    )
    n, measures = F.col("n"), ("score", "finding")
    question_means = site_question_stats.groupBy("question_id").agg(
        *[(F.sum(m) / F.sum(n)).alias(f"usual_{m}") for m in measures]
    )
    gap_features = [
        (F.sum(F.col(m) - n * F.col(f"usual_{m}")) / (F.sum(n) + _PRIOR_ANSWERS)).alias(
            f"{m}_gap"
        )
        for m in measures
    ]
    site_features = (
        skew_join(site_question_stats, question_means, "question_id")
        .groupBy("site_id")
        .agg(*gap_features, F.log1p(F.sum(n)).alias("log_answers"))
    )
    status = normalized("accreditation_status")
    at_risk = F.when(status.isin(*AT_RISK), True).when(status == NOT_AT_RISK, False)
    return (
        audits.current_sites.select("site_id", at_risk.alias("at_risk"))
        .join(site_features, "site_id", "left")
        .fillna(0.0, list(FEATURES))
    )


def accreditation_risk(audits: Audits, folds: int = 5) -> DataFrame:
    """Return each site's ``risk``, predicted out of fold to avoid leaking its own label.

    Sites are assigned to folds by hashing their ID. Each fold is scored by a model trained on the others.
    """
    sites = materialize(build_site_features(audits))
    fold = F.pmod(F.xxhash64("site_id"), F.lit(folds))

    def fit_fold_model(holdout_fold: int) -> LogisticModel:
        train_df = sites.where(F.col("at_risk").isNotNull() & (fold != holdout_fold))
        return fit_logistic(train_df, FEATURES, "at_risk")

    models = run_concurrently(sites.sparkSession, fit_fold_model, range(folds))
    risk = F.get(F.array(*[model.probability() for model in models]), fold.cast("int"))
    return sites.select("site_id", "at_risk", risk.alias("risk"))
