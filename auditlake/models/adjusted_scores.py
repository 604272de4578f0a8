"""Site scores adjusted for question difficulty.

Each answer's score is modelled as the overall mean plus a site effect plus a question effect, with
a ridge penalty on all effects. Question effects far outnumber site effects and can be derived from
them in closed form, so they are eliminated. This leaves a sparse positive definite system over the
sites, which is solved by conjugate gradients. Its vectors are columns of a DataFrame with one row
per site; only four scalars per iteration are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits, join_headers
from auditlake.operators.joins import skew_join
from auditlake.scratch import IterationState, materialize_with_metrics, staged

_SCORE_EPSILON = 1e-9


def adjusted_site_scores(
    audits: Audits, penalty: float = 20.0, tolerance: float = 5e-4, max_steps: int = 500
) -> DataFrame:
    """Return each site's answer count, raw mean score and adjusted score (overall mean plus site effect).

    Every adjusted score is guaranteed to be within the relative ``tolerance`` of the exact solution.
    """
    site_question_stats, metrics = materialize_with_metrics(
        join_headers(audits.scored_answers, audits.site_headers())
        .groupBy("site_id", "question_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("numerator") / F.col("denominator")).alias("score"),
        ),
        mean=F.try_divide(F.sum("score"), F.sum("n")),
    )
    mean = metrics["mean"] or 0.0
    n = F.col("n")
    centered_score = F.col("score") - F.col("n") * mean
    question_stats = site_question_stats.groupBy("question_id").agg(
        (F.sum(n) + penalty).alias("question_weight"),
        F.sum(centered_score).alias("question_excess"),
    )
    weight_share = n / F.col("question_weight")
    linear_system = (
        skew_join(site_question_stats, question_stats, "question_id")
        .groupBy("site_id")
        .agg(
            F.sum(n).alias("scored_answers"),
            (F.sum("score") / F.sum(n)).alias("raw_score"),
            (penalty + F.sum(n - n * weight_share)).alias("diagonal"),
            (penalty + penalty * F.sum(weight_share)).alias("row_sum"),
            F.sum(centered_score - weight_share * F.col("question_excess")).alias(
                "residual"
            ),
        )
        .withColumn("adjusted_score", F.lit(mean))
    )
    with staged(linear_system) as sites:
        solution = _conjugate_gradients(
            sites, site_question_stats, penalty, tolerance, max_steps
        )
    return solution.select("site_id", "scored_answers", "raw_score", "adjusted_score")


def _conjugate_gradients(
    sites: DataFrame,
    site_question_stats: DataFrame,
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve with the Chronopoulos-Gear (1989) conjugate gradient variant, which needs one pass per iteration.

    The matrix is diagonally dominant with no positive off-diagonal entries, so each site's error is
    bounded by ``max(abs(residual) / row_sum)``. This bound is used as the stopping criterion.
    """
    residual = F.col("residual")
    preconditioned_residual = F.col("probe")
    matvec = F.col("probe_image")
    sites = sites.withColumns({"direction": F.lit(0.0), "direction_image": F.lit(0.0)})
    state = IterationState()
    previous_energy = None
    step_size = 1.0
    for _ in range(max_steps):
        sites, metrics = state.advance(
            _with_matrix_vector_product(
                sites.withColumn("probe", residual / F.col("diagonal")),
                site_question_stats,
                penalty,
            ),
            energy=F.sum(residual * preconditioned_residual),
            curvature=F.sum(matvec * preconditioned_residual),
        )
        if not metrics["energy"]:
            return sites
        beta = metrics["energy"] / previous_energy if previous_energy else 0.0
        step_size = metrics["energy"] / (
            metrics["curvature"] - beta * metrics["energy"] / step_size
        )
        previous_energy = metrics["energy"]
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        sites = sites.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "adjusted_score": F.col("adjusted_score") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
        error_bound, min_abs_score = sites.agg(
            F.max(F.abs(residual) / F.col("row_sum")), F.min(F.abs("adjusted_score"))
        ).head()
        if error_bound <= tolerance * max(min_abs_score, _SCORE_EPSILON):
            return sites
    raise ArithmeticError(f"the site effects did not converge in {max_steps} steps")


def _with_matrix_vector_product(
    sites: DataFrame, site_question_stats: DataFrame, penalty: float
) -> DataFrame:
    """Add ``probe_image``, the system matrix times ``probe``, by aggregating per question and then per site."""
    n = F.col("n")
    question_effects = (
        skew_join(site_question_stats, sites.select("site_id", "probe"), "site_id")
        .groupBy("question_id")
        .agg((F.sum(n * F.col("probe")) / (F.sum(n) + penalty)).alias("absorbed"))
    )
    site_corrections = (
        skew_join(site_question_stats, question_effects, "question_id")
        .groupBy("site_id")
        .agg(F.sum(n * F.col("absorbed")).alias("absorbed"))
    )
    matvec = (F.col("scored_answers") + penalty) * F.col("probe") - F.col("absorbed")
    return (
        sites.join(site_corrections, "site_id")
        .withColumn("probe_image", matvec)
        .drop("absorbed")
    )
