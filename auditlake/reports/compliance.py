"""Reports on compliance, the fraction of checked cases that met the rule.

Answers are attributed to the site, checklist and date of their observation's current header. They
are pre-aggregated to the coarsest grain a report allows before each join.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.audits import Audits, answer_aggregates, join_headers
from auditlake.functions.text import normalized
from auditlake.functions.times import utc_month, utc_week
from auditlake.operators.joins import skew_join
from auditlake.operators.ordered import (
    value_distribution,
    top_n_per_group,
    median_of_distribution,
)
from auditlake.scratch import materialize

DEPARTMENT_LEVELS = ("department", "department_level_2", "department_level_3")
NO_DEPARTMENT = "(none)"


def compliance() -> Column:
    """Return the ratio of ``met`` to ``checked``, or null if nothing was checked."""
    return F.try_divide("met", "checked").alias("compliance")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def site_totals(
    audits: Audits, *columns: str, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Total scored ``observations``, ``met`` and ``checked`` per site and header ``columns``, or ``by`` if given."""
    return (
        audits.site_headers(*columns)
        .join(audits.observation_totals, "observation_id")
        .groupBy("site_id", *(by or columns))
        .agg(F.count("*").alias("observations"), *sum_columns("met", "checked"))
    )


def site_category_totals(audits: Audits) -> DataFrame:
    """Sum ``met`` and ``checked`` per site and current checklist category."""
    return (
        site_totals(audits, "tracer_id")
        .join(audits.current_tracers, ["site_id", "tracer_id"])
        .groupBy("site_id", "category_name")
        .agg(*sum_columns("met", "checked"))
    )


def observation_scores(audits: Audits) -> DataFrame:
    """Return each observation's score. Those with no scored answers get zero totals and null compliance."""
    total_cols = ["scored_answers", "findings", "met", "checked"]
    return (
        audits.current_headers("site_id", "tracer_id", "observation_date")
        .join(audits.observation_totals, "observation_id", "left")
        .fillna(0, total_cols)
        .select(
            "observation_id",
            "site_id",
            "tracer_id",
            "observation_date",
            *total_cols,
            compliance(),
        )
    )


def program_monthly_compliance(audits: Audits) -> DataFrame:
    """Compute compliance per program and month, along with the previous calendar month's value.

    An observation counts once for each program to which its checklist was ever assigned.
    """
    assignments = audits.tracers.select("site_id", "tracer_id", "program_id").distinct()
    month = utc_month("observation_date").alias("month")
    monthly_totals = site_totals(
        audits, "tracer_id", "observation_date", by=["tracer_id", month]
    )
    month_window = Window.partitionBy("program_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    return (
        monthly_totals.join(assignments, ["site_id", "tracer_id"])
        .groupBy("program_id", "month")
        .agg(
            F.count_distinct("site_id").alias("sites"),
            *sum_columns("observations", "met", "checked"),
        )
        .select("*", compliance())
        .withColumn(
            "previous_compliance",
            F.when(is_consecutive_month, F.lag("compliance").over(month_window)),
        )
    )


def department_rollup(audits: Audits) -> DataFrame:
    """Roll up compliance by site (depth 0) and department hierarchy (depths 1 to 3)."""
    department_cols = [
        F.coalesce(normalized(c), F.lit(NO_DEPARTMENT)).alias(c)
        for c in DEPARTMENT_LEVELS
    ]
    group_keys = ["site_id", *DEPARTMENT_LEVELS]
    depth = len(DEPARTMENT_LEVELS) - F.bit_count(F.grouping_id())
    return (
        site_totals(audits, *DEPARTMENT_LEVELS, by=department_cols)
        .groupingSets(
            [group_keys[:length] for length in range(1, len(group_keys) + 1)],
            *group_keys,
        )
        .agg(depth.alias("depth"), *sum_columns("observations", "met", "checked"))
        .fillna("", list(DEPARTMENT_LEVELS))
        .select(
            "site_id",
            "depth",
            *DEPARTMENT_LEVELS,
            "observations",
            "met",
            "checked",
            compliance(),
        )
    )


def category_scorecard(audits: Audits) -> DataFrame:
    """Compare each organization's compliance per checklist category with that of all other organizations."""
    org_totals = (
        site_category_totals(audits)
        .join(audits.current_sites, "site_id")
        .groupBy("hco_id", "category_name")
        .agg(F.count("*").alias("sites"), *sum_columns("met", "checked"))
    )
    org_totals = materialize(org_totals)
    category_totals = org_totals.groupBy("category_name").agg(
        F.sum("met").alias("all_met"), F.sum("checked").alias("all_checked")
    )
    others_compliance = F.try_divide(
        F.col("all_met") - F.col("met"), F.col("all_checked") - F.col("checked")
    )
    return skew_join(org_totals, category_totals, "category_name").select(
        *org_totals.columns, compliance(), others_compliance.alias("others_compliance")
    )


def weakest_questions(
    audits: Audits, count: int = 5, min_answers: int = 5
) -> DataFrame:
    """Return each site's lowest-compliance questions with a failure and at least ``min_answers`` answers.

    Ties are broken by most checked cases, then by lowest question id.
    """
    question_scores = (
        join_headers(audits.scored_answers, audits.site_headers())
        .groupBy("site_id", "question_id")
        .agg(*answer_aggregates())
        .where(
            (F.col("scored_answers") >= min_answers) & (F.col("met") < F.col("checked"))
        )
        .select("*", compliance())
    )
    order_cols = ["compliance", F.desc("checked"), "question_id"]
    return top_n_per_group(
        question_scores, ["site_id"], order_cols, count, "position"
    ).select(
        "site_id",
        "position",
        "question_id",
        "scored_answers",
        "met",
        "checked",
        "compliance",
    )


def site_peer_ranking(audits: Audits) -> DataFrame:
    """Rank sites by compliance within their organization type and add the exact peer group median.

    Sites with a null type form one peer group, and tied sites share a rank.
    """
    site_scores = materialize(
        site_totals(audits)
        .join(audits.current_sites, "site_id")
        .select(
            "site_id",
            F.struct("organization_type").alias("peer_group"),
            "checked",
            compliance(),
        )
    )
    distribution = materialize(
        value_distribution(site_scores, ["peer_group"], "compliance", bucket_width=1e-4)
    )
    peer_stats = distribution.groupBy("peer_group").agg(
        F.sum("equal").alias("peers"),
        median_of_distribution("compliance").alias("peer_median"),
    )
    rankings = skew_join(distribution, peer_stats, "peer_group").withColumn(
        "peer_rank", F.col("above") + 1
    )
    return skew_join(site_scores, rankings, ["peer_group", "compliance"]).select(
        "site_id",
        "peer_group.*",
        "checked",
        "compliance",
        "peers",
        "peer_rank",
        "peer_median",
    )


def compliance_drop_alerts(
    audits: Audits,
    drop: Fraction = Fraction("0.15"),
    baseline_weeks: int = 4,
    min_checked: int = 20,
) -> DataFrame:
    """Return the weeks in which a site's compliance was at least ``drop`` below its trailing baseline.

    Both the week and its baseline need at least ``min_checked`` cases. The comparison uses integer
    arithmetic, so a drop of exactly the threshold is not lost to rounding.
    """
    baseline_window = (
        Window.partitionBy("site_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    met, checked, baseline_met, baseline_checked = (
        F.col(name).cast("decimal(19, 0)")
        for name in ("met", "checked", "baseline_met", "baseline_checked")
    )
    scaled_drop = baseline_met * checked - met * baseline_checked
    return (
        site_totals(
            audits,
            "observation_date",
            by=[utc_week("observation_date").alias("week_start")],
        )
        .withColumns(
            {
                f"baseline_{name}": F.sum(name).over(baseline_window)
                for name in ("met", "checked")
            }
        )
        .where((checked >= min_checked) & (baseline_checked >= min_checked))
        .where(
            scaled_drop * drop.denominator
            >= checked * baseline_checked * drop.numerator
        )
        .withColumn(
            "baseline_compliance", F.col("baseline_met") / F.col("baseline_checked")
        )
        .select(
            "site_id",
            "week_start",
            "checked",
            compliance(),
            "baseline_checked",
            "baseline_compliance",
        )
    )
