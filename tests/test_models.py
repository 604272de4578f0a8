"""Tests that validate models against reference calculations and held-out outcomes."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from auditlake import Audits, DataFolder
from auditlake.models import finding_risk
from auditlake.models import plans as models
from auditlake.models.accreditation_risk import accreditation_risk
from auditlake.models.logistic import LogisticModel
from auditlake.models.themes import finding_themes
from auditlake.models.volume_forecast import (
    observation_volume_forecast,
    forecast_daily_totals,
)
from auditlake.plans.statements import get_plan_sql
from auditlake.schemas import DETAILS, HEADERS, PROGRAMS, SITES, TRACERS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    utc_time,
    make_audits,
    multiset,
    create_duckdb_connection,
    header,
    values,
)


def to_sorted_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def query_answer_facts(data_dir: str) -> pd.DataFrame:
    return (
        create_duckdb_connection(data_dir).sql(get_plan_sql("answer_fact_build")).df()
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    ranks = scores.rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_saved_finding_model_scores_unlabelled_cases(spark, awkward_dir, tmp_path):
    cases_df = finding_risk.build_finding_cases(
        Audits(DataFolder(spark, awkward_dir).read)
    )
    finding_risk.train(cases_df, str(tmp_path / "model"))
    unseen_df = cases_df.drop("failed").withColumn(
        "question_id", F.lit(12345).cast("bigint")
    )
    scored_df = finding_risk.score(unseen_df, str(tmp_path / "model"))
    assert scored_df.where("risk > 0 AND risk < 1").count() == cases_df.count()


def test_finding_model_trains_on_all_cases_without_target_leakage(
    spark, tmp_path, monkeypatch
):
    def fake_fit_logistic(examples, features, label):
        training_rows.extend(examples.select("by_site").collect())
        return LogisticModel(0.0, dict.fromkeys(features, 0.0))

    training_rows = []
    monkeypatch.setattr(finding_risk, "fit_logistic", fake_fit_logistic)
    id_exprs = [
        f"id AS {name}_id" for name in ("observation", "question", "site", "tracer")
    ]
    cases_df = spark.range(50).selectExpr(
        *id_exprs, "'' AS department", "id < 9 AS failed"
    )
    finding_risk.train(cases_df, str(tmp_path / "model"))
    assert [row.by_site for row in training_rows] == pytest.approx([0] * 50)


def test_accreditation_risk_meets_auc_threshold_on_labelled_sites(spark, large_dir):
    result_pdf = to_sorted_pandas(
        models.accreditation_risk_model(spark, large_dir), "site_id"
    )
    labelled_pdf = result_pdf.dropna(subset="at_risk")
    assert result_pdf.site_id.is_unique and result_pdf.risk.between(0, 1).all()
    assert 500 <= len(labelled_pdf) < len(result_pdf)
    assert area_under_curve(labelled_pdf.at_risk, labelled_pdf.risk) > 0.8


def test_site_risk_is_independent_of_its_own_status(spark):
    def score_site_with_status(status):
        tables = generate_edge_case_tables()
        tables[SITES].append(
            {"site_id": 1, "accreditation_status": status, "last_updated": "2030-01-01"}
        )
        return (
            accreditation_risk(make_audits(spark, tables)).where("site_id = 1").head()
        )

    denied = score_site_with_status(" DENIED")
    accredited = score_site_with_status("Accredited")
    assert (denied.at_risk, accredited.at_risk) == (True, False)
    assert denied.risk == pytest.approx(accredited.risk)


def compute_cluster_distances(spark, data_dir):
    """Return the cluster assignments and each site's squared distance to every centroid and to the global mean."""
    answers_pdf = query_answer_facts(data_dir).dropna(subset="category_name")
    category_totals = answers_pdf.groupby(["site_id", "category_name"])[
        ["numerator", "denominator"]
    ].sum()
    site_totals = category_totals.groupby("site_id").sum()
    site_compliance = site_totals.numerator / site_totals.denominator
    profiles = (
        (category_totals.numerator / category_totals.denominator)
        .unstack()
        .sub(site_compliance, axis=0)
        .fillna(0)
        .to_numpy(float)
    )

    result_pdf = to_sorted_pandas(
        models.site_profile_clusters(spark, data_dir), "site_id"
    )
    clusters, labels = np.unique(result_pdf.cluster, return_inverse=True)
    sq_distances = np.stack(
        [
            ((profiles - profiles[labels == n].mean(0)) ** 2).sum(1)
            for n in range(len(clusters))
        ],
        1,
    )
    assert list(result_pdf.site_id) == list(site_compliance.index)
    np.testing.assert_allclose(result_pdf.compliance, site_compliance.to_numpy(float))
    np.testing.assert_allclose(
        result_pdf.distance,
        np.sqrt(sq_distances[np.arange(len(labels)), labels]),
        atol=1e-7,
    )
    return result_pdf, sq_distances, ((profiles - profiles.mean(0)) ** 2).sum(1)


def test_forecast_tracks_daily_totals_and_outperforms_constant_baseline(
    spark, large_dir
):
    result_pdf = to_sorted_pandas(
        models.observation_volume_forecast(spark, large_dir), "site_id"
    )
    daily_totals = result_pdf.groupby("forecast_day")[["actual", "forecast"]].sum()
    assert (
        len(result_pdf) == 14 * result_pdf.site_id.nunique()
        and (result_pdf.forecast >= 0).all()
    )
    assert (
        daily_totals.actual - daily_totals.forecast
    ).abs().sum() <= 0.15 * daily_totals.actual.sum()
    assert (
        (result_pdf.actual - result_pdf.forecast) ** 2
    ).mean() < result_pdf.actual.var(ddof=0)


def test_future_observations_do_not_leak_into_forecast(spark):
    def run_forecast(*future_headers):
        history = [header(1, site_id=1, observation_date="2024-01-07 23:59:59")]
        return observation_volume_forecast(
            make_audits(spark, {HEADERS: [*history, *future_headers]}), date(2024, 1, 8)
        )

    with_future_df = run_forecast(
        *[header(n, site_id=n % 2, observation_date="2024-01-08") for n in range(2, 8)]
    )
    assert values(with_future_df.drop("actual")) == values(
        run_forecast().drop("actual")
    )
    assert values(
        with_future_df.where("actual > 0"), "forecast_day", "actual"
    ) == multiset((date(2024, 1, 8), 3))


def test_site_forecast_share_decays_with_age_of_history(spark):
    history = [
        header(1, site_id=1, observation_date="2023-01-12"),
        header(2, site_id=2, observation_date="2024-01-07"),
    ]
    forecast_df = observation_volume_forecast(
        make_audits(spark, {HEADERS: history}), date(2024, 1, 8), half_life_days=90
    )
    old_site_total, recent_site_total = (
        to_sorted_pandas(forecast_df, "site_id").groupby("site_id").forecast.sum()
    )
    assert old_site_total > 0 and old_site_total / recent_site_total == pytest.approx(
        0.5**4
    )


def test_daily_forecast_extrapolates_trend_and_weekly_seasonality_ignoring_days_before_recording():
    weekly_pattern = np.array([3, 3, 3, 3, 2, 1, 0])
    totals = np.concatenate(
        [
            np.eye(7)[0],
            np.zeros(7),
            *[weekly_pattern * level for level in range(10, 16)],
        ]
    )
    np.testing.assert_allclose(
        forecast_daily_totals(totals, 14),
        [*weekly_pattern * 16, *weekly_pattern * 17],
        atol=1e-9,
    )


def test_themes_are_phrases_that_distinguish_findings_from_passes(spark):
    # The comment text is synthetic test data.
    long_comment = "Told the lead. " * 2_000
    finding_comments = ["Cart 1: seal broken. Told the lead."] * 5 + [
        f"{long_comment}SEAL  broken",
        "Cart 3: odd",
        "42",
    ]
    passing_comments = ["Cart 2: fine. Told the lead."] * 5
    answers = [
        {
            "observation_id": n,
            "question_id": 1,
            "numerator": int(text in passing_comments),
            "denominator": 1,
        }
        | {"additional_information": text}
        for n, text in enumerate([*finding_comments, *passing_comments, " ", None])
    ]
    audits = make_audits(
        spark,
        {DETAILS: answers * 2, HEADERS: [header(n, site_id=1) for n in range(20)]},
    )
    assert values(finding_themes(audits), "month", "theme", "findings") == multiset(
        (date(2024, 1, 1), "seal broken", 6), (date(2024, 1, 1), "(other)", 2)
    )


def test_extracts_shared_theme_from_distinct_sentences(spark):
    # The comment text is synthetic test data.
    items = "cart door tray box bag kit lid jar bin rack".split()
    comments = [
        (passed, f"the seal was {['broken', 'fine'][passed]} on the {item}")
        for passed in (0, 1)
        for item in items
    ]
    answers = [
        {
            "observation_id": n,
            "question_id": 1,
            "numerator": passed,
            "denominator": 1,
            "additional_information": text,
        }
        for n, (passed, text) in enumerate(comments)
    ]
    audits = make_audits(
        spark, {DETAILS: answers, HEADERS: [header(n, site_id=1) for n in range(20)]}
    )
    assert values(finding_themes(audits), "theme", "findings") == multiset(
        ("the seal was broken on the", 10)
    )
