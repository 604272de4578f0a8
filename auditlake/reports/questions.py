"""Question-level reports: finding duration, co-failures and choice distributions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.audits import Audits, is_applicable, join_headers
from auditlake.functions.text import normalized
from auditlake.functions.times import WEEK, elapsed_micros, timestamp_or_now, to_micros
from auditlake.operators.joins import skew_join
from auditlake.operators.ordered import top_n_per_group
from auditlake.operators.runs import failure_runs
from auditlake.scratch import materialize

_QUESTIONS_PER_BLOCK = 256
_PAIR_KEYS = ["question_a", "question_b"]


def finding_episodes(audits: Audits) -> DataFrame:
    """Return each run of consecutive failures per site and question, with the time of the next pass."""
    checks = join_headers(audits.checks, audits.site_headers("observation_date"))
    keys = ["site_id", "question_id"]
    return failure_runs(
        checks, keys, "observation_date", "observation_id", F.col("failed")
    ).select(
        *keys,
        F.col("first_id").alias("first_observation_id"),
        F.col("started_at").alias("opened_at"),
        "last_failed_at",
        F.col("failures").alias("failed_checks"),
        F.col("closed_at").alias("resolved_at"),
    )


def finding_resolution_curve(
    audits: Audits, clock: datetime | None = None
) -> DataFrame:
    """Estimate the share of findings still open after each week, by organization type.

    Uses the Kaplan-Meier estimator, because averaging only resolved episodes would ignore
    long-running ones. Episodes still open at ``clock`` are right-censored at that time.
    """
    now = timestamp_or_now(clock)
    week = (
        F.floor(
            elapsed_micros("opened_at", F.least("resolved_at", now)) / to_micros(WEEK)
        )
        + 1
    )
    site_types = audits.current_sites.select("site_id", "organization_type")
    type_window = Window.partitionBy("organization_type")
    return (
        skew_join(
            finding_episodes(audits).where(F.col("opened_at") <= now),
            site_types,
            "site_id",
        )
        .groupBy("organization_type", week.alias("week"))
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("resolved_at") <= now).alias("resolved"),
        )
        .withColumn(
            "open_at_start", F.sum("leaving").over(type_window.orderBy(F.desc("week")))
        )
        .withColumn(
            "still_open",
            F.product(F.expr("1 - resolved / open_at_start")).over(
                type_window.orderBy("week")
            ),
        )
        .select("organization_type", "week", "open_at_start", "resolved", "still_open")
    )


def question_cofailure(
    audits: Audits, min_together: int = 3, wide: int = 64
) -> DataFrame:
    """Return question pairs that failed together in at least ``min_together`` observations.

    Counts and lift cover the observations in which both questions were scored. Observations with up
    to ``wide`` questions are self-joined directly, at a bounded cost per answer. Wider ones, such as
    those with a placeholder ID, are never expanded into all pairs: only candidate pairs that can
    still qualify are looked up in them. ``wide`` therefore affects performance but not the result.
    """
    checks = materialize(audits.checks)
    wide_observations = materialize(
        checks.groupBy("observation_id")
        .agg(F.count("*").alias("width"))
        .where(F.col("width") > wide)
    )
    narrow_counts = materialize(
        _count_pair_failures(
            _build_question_pairs(
                skew_join(checks, wide_observations, "observation_id", "anti")
            )
        )
    )

    wide_checks = materialize(skew_join(checks, wide_observations, "observation_id"))
    candidates = (
        narrow_counts.where("both_failed > 0")
        .select(_PAIR_KEYS)
        .union(_cofailure_candidates(wide_checks, min_together))
    )
    count_columns = ("both_scored", "a_failed", "b_failed", "both_failed")
    return (
        narrow_counts.union(
            _count_pair_failures(
                _lookup_pair_observations(candidates.distinct(), wide_checks)
            )
        )
        .groupBy(_PAIR_KEYS)
        .agg(*[F.sum(column).alias(column) for column in count_columns])
        .where(F.col("both_failed") >= min_together)
        .withColumn(
            "lift",
            F.expr("double(both_failed) * both_scored / (double(a_failed) * b_failed)"),
        )
    )


def _select_pair_side(checks: DataFrame, side: str) -> DataFrame:
    return checks.selectExpr(
        "observation_id", f"question_id AS question_{side}", f"failed AS {side}_failed"
    )


def _build_question_pairs(checks: DataFrame) -> DataFrame:
    return (
        _select_pair_side(checks, "a")
        .join(_select_pair_side(checks, "b"), "observation_id")
        .where("question_a < question_b")
    )


def _count_pair_failures(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_KEYS).agg(
        F.count("*").alias("both_scored"),
        F.count_if("a_failed").alias("a_failed"),
        F.count_if("b_failed").alias("b_failed"),
        F.count_if(F.col("a_failed") & F.col("b_failed")).alias("both_failed"),
    )


def _cofailure_candidates(checks: DataFrame, min_together: int) -> DataFrame:
    """Return a superset of the pairs that fail together at least ``min_together`` times.

    Uses prefix filtering, as in set-similarity joins: for each question, exclude the
    ``min_together - 1`` widest observations in which it failed. No qualifying pair is lost, because
    the narrowest observation in which both failed cannot be excluded for either question.
    """
    failures = checks.where("failed")
    widest_failures = top_n_per_group(
        failures,
        ["question_id"],
        [F.desc("width"), "observation_id"],
        min_together - 1,
        "nth",
    )
    return _build_pairs_in_blocks(
        skew_join(failures, widest_failures, ["observation_id", "question_id"], "anti")
    )


def _build_pairs_in_blocks(checks: DataFrame) -> DataFrame:
    """Build question pairs per observation, salting the self-join to spread very wide ones across tasks.

    The partition count is explicit because AQE sees only the small input and would coalesce it into one task.
    """
    num_blocks_expr = f"int(ceil(width / {_QUESTIONS_PER_BLOCK}))"
    join_keys = ["observation_id", "block"]
    num_partitions = int(checks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        checks.selectExpr(
            "observation_id", f"{block_expr} AS block", f"question_id AS {name}"
        ).repartition(num_partitions, *join_keys)
        for name, block_expr in zip(
            _PAIR_KEYS,
            (
                f"pmod(hash(question_id), {num_blocks_expr})",
                f"explode(sequence(0, {num_blocks_expr} - 1))",
            ),
        )
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .where("question_a < question_b")
        .select(_PAIR_KEYS)
    )


def _lookup_pair_observations(pairs: DataFrame, checks: DataFrame) -> DataFrame:
    """Find the observations that scored both questions of each pair, joining on the rarer question first."""
    question_counts = checks.groupBy("question_id").count()
    for side in "ab":
        pairs = skew_join(
            pairs,
            question_counts.toDF(f"question_{side}", f"asked_{side}"),
            f"question_{side}",
        )
    lookup_keys = pairs.selectExpr(
        *_PAIR_KEYS,
        "IF(asked_a <= asked_b, question_a, question_b) AS question_rare",
        "IF(asked_a <= asked_b, question_b, question_a) AS question_common",
    )
    rare_matches = skew_join(
        _select_pair_side(checks, "rare"), lookup_keys, "question_rare"
    )
    return skew_join(
        rare_matches,
        _select_pair_side(checks, "common"),
        ["observation_id", "question_common"],
    ).selectExpr(
        *_PAIR_KEYS,
        "IF(question_a = question_rare, rare_failed, common_failed) AS a_failed",
        "IF(question_b = question_rare, rare_failed, common_failed) AS b_failed",
    )


def choice_distribution(audits: Audits) -> DataFrame:
    """Count observations per question and choice, with their share of those that selected any choice."""
    choices = F.array_compact(F.transform(F.split("multiple_choices", ","), normalized))
    selections = (
        audits.details.where(is_applicable())
        .select("question_id", "observation_id", "multiple_choices")
        .where(
            "question_id IS NOT NULL AND observation_id IS NOT NULL AND multiple_choices IS NOT NULL"
        )
        .withColumn("choice", F.explode(choices))
    )
    counts = selections.groupingSets(
        [["question_id", "choice"], ["question_id"]], "question_id", "choice"
    ).agg(F.count_distinct("observation_id").alias("observations"))
    counts = materialize(counts)
    is_total = F.col("choice").isNull()
    question_totals = counts.where(is_total).select(
        "question_id", F.col("observations").alias("answered")
    )
    return skew_join(
        counts.where(~is_total), question_totals, "question_id"
    ).withColumn("share", F.col("observations") / F.col("answered"))
