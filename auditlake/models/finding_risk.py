"""Predict the probability that a question fails in an upcoming observation.

The model target-encodes question, site, checklist and department using historical failure rates and
combines the encodings with logistic regression. The encodings grow with the data, so they are stored
as Parquet and applied by joins rather than held as coefficients.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits, join_headers
from auditlake.folders import Folder
from auditlake.functions.text import normalized
from auditlake.functions.times import timestamp_or_now
from auditlake.models.logistic import (
    LogisticModel,
    fit_logistic,
    log_odds,
    smoothed_rate,
)
from auditlake.operators.joins import skew_join
from auditlake.scratch import materialize, write_and_reload, staged

GROUPINGS = {
    "by_question": ("question_id",),
    "by_site": ("site_id",),
    "by_checklist": ("site_id", "tracer_id"),
    "by_department": ("department",),
}

# Pseudo-count of average cases used to shrink each group's failure rate towards the overall rate.
_PRIOR_CASES = 8
_FOLDS = 5
_RATES, _WEIGHTS = "rates", "weights.json"
_RATES_SCHEMA = "group bigint, evidence double, evidence_without_fold array<double>, grouping string"


def build_finding_cases(audits: Audits) -> DataFrame:
    """Return each observation's scored questions with the features available before they were answered."""
    headers = audits.current_headers(
        "site_id", "tracer_id", "department", "observation_date"
    )
    return join_headers(
        audits.checks, headers.withColumn("department", normalized("department"))
    )


def train(cases: DataFrame, path: str) -> None:
    """Train on historical cases and save the model to a new folder.

    To avoid target leakage, observations are split into folds and the regression weights are fitted
    on out-of-fold encodings. The encodings saved for scoring use all cases.
    """
    failed = F.col("failed")
    fold = F.pmod(F.xxhash64("observation_id"), F.lit(_FOLDS)).cast("int")
    total_count, failure_count = cases.agg(F.count("*"), F.count_if(failed)).head()
    base_rate = smoothed_rate(failure_count, total_count)

    def compute_weight_of_evidence(condition: Column) -> Column:
        smoothed_failures = F.count_if(condition & failed) + _PRIOR_CASES * base_rate
        smoothed_passes = F.count_if(condition & ~failed) + _PRIOR_CASES * (
            1 - base_rate
        )
        return F.log(smoothed_failures / smoothed_passes) - log_odds(base_rate)

    out_of_fold_encodings = F.array(
        *[
            compute_weight_of_evidence(F.col("fold") != fold_id)
            for fold_id in range(_FOLDS)
        ]
    )
    encodings = write_and_reload(
        cases.select(
            fold.alias("fold"),
            failed,
            *[F.xxhash64(*keys).alias(name) for name, keys in GROUPINGS.items()],
        )
        .unpivot(["fold", "failed"], list(GROUPINGS), "grouping", "group")
        .groupBy("grouping", "group")
        .agg(
            compute_weight_of_evidence(F.lit(True)).alias("evidence"),
            out_of_fold_encodings.alias("evidence_without_fold"),
        ),
        f"{path}/{_RATES}",
    )
    train_df = _with_target_encoding(
        cases, encodings, F.col("evidence_without_fold")[fold]
    )
    with staged(train_df.select(*GROUPINGS, failed)) as train_df:
        model = fit_logistic(train_df, list(GROUPINGS), "failed")
    Folder(cases.sparkSession, path).write_text(_WEIGHTS, json.dumps(asdict(model)))


def score(cases: DataFrame, path: str) -> DataFrame:
    """Add the ``risk`` predicted by a saved model. Unseen questions and sites are encoded as average."""
    spark = cases.sparkSession
    model = LogisticModel(**json.loads(Folder(spark, path).read_text(_WEIGHTS)))
    encodings = spark.read.schema(_RATES_SCHEMA).parquet(f"{path}/{_RATES}")
    return _with_target_encoding(cases, encodings, F.col("evidence")).select(
        *cases.columns, model.probability().alias("risk")
    )


def backtest(audits: Audits, cutoff: datetime, path: str) -> DataFrame:
    """Train on the cases before the cutoff and score the rest with the saved model."""
    cases = materialize(build_finding_cases(audits))
    is_before_cutoff = F.col("observation_date") < timestamp_or_now(cutoff)
    train(cases.where(is_before_cutoff), path)
    return score(cases.where(~is_before_cutoff), path).select(
        "observation_id", "question_id", "failed", "risk"
    )


def _with_target_encoding(
    cases: DataFrame, encodings: DataFrame, encoded_value: Column
) -> DataFrame:
    for grouping, keys in GROUPINGS.items():
        lookup = encodings.where(F.col("grouping") == grouping)
        joined = skew_join(
            cases.withColumn("group", F.xxhash64(*keys)), lookup, "group", "left"
        )
        cases = joined.select(
            *cases.columns, F.coalesce(encoded_value, F.lit(0.0)).alias(grouping)
        )
    return cases
