"""Extract recurring themes from auditors' comments on failed answers.

A theme is an n-gram that is frequent in comments on findings and much rarer in comments on passing
answers. This contrast separates problems ("seal broken") from equipment names and boilerplate
remarks ("told the shift lead"), which occur in both, without requiring a language-specific stop word
list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits, is_finding, is_scorable, join_headers
from auditlake.functions.times import utc_month
from auditlake.operators.joins import skew_join
from auditlake.scratch import materialize, materialize_with_metrics

NO_THEME = "(other)"


def extract_ngrams(comment: Column | str, max_words: int) -> Column:
    """Return distinct lowercase n-grams of up to ``max_words`` words that do not span punctuation or numbers."""
    normalized_text = F.regexp_replace(F.lower(comment), r"\h+", " ")
    clauses = F.array_distinct(
        F.regexp_extract_all(
            normalized_text, F.lit(r"\p{L}[\p{L}\p{M}'’ -]*[\p{L}\p{M}]"), 0
        )
    )

    def build_ngrams(words: Column) -> Column:
        def build_ngrams_at(_: Column, start: Column) -> Column:
            return F.array(
                *[
                    F.array_join(F.slice(words, start + 1, size + 1), " ")
                    for size in range(max_words)
                ]
            )

        return F.flatten(F.transform(words, build_ngrams_at))

    return F.array_distinct(
        F.flatten(
            F.transform(
                F.transform(clauses, lambda clause: F.split(clause, " ")), build_ngrams
            )
        )
    )


def finding_themes(
    audits: Audits, min_findings: int = 5, min_lift: float = 3.0, max_words: int = 6
) -> DataFrame:
    """Count findings that have comments, per site, month and theme.

    A theme must occur in at least ``min_findings`` comments on findings, at a rate at least ``min_lift``
    times its rate in comments on passes. If no pass has a comment, only ``min_findings`` applies. An
    n-gram is dropped when a longer one covers most of its findings, leaving the longest common phrase.
    A finding is counted under each of its themes, or under ``(other)`` if it has none.
    """
    check_keys = ["observation_id", "question_id"]
    comments, metrics = materialize_with_metrics(
        audits.details.where(is_scorable() & (F.trim("additional_information") != ""))
        .select(*check_keys, is_finding().alias("failed"), "additional_information")
        .distinct(),
        findings=F.count_if("failed"),
        passes=F.count_if(~F.col("failed")),
    )
    phrase = F.explode_outer(extract_ngrams("additional_information", max_words))
    comment_ngrams = comments.select(*check_keys, "failed", phrase.alias("phrase"))
    finding_count = F.col("in_findings")
    pass_count = F.col("in_passes")
    meets_min_lift = (
        finding_count * float(metrics["passes"])
        >= min_lift * metrics["findings"] * pass_count
    )
    candidates = materialize(
        comment_ngrams.groupBy("phrase")
        .agg(
            F.count_if("failed").alias("in_findings"),
            F.count_if(~F.col("failed")).alias("in_passes"),
        )
        .where((finding_count >= min_findings) & meets_min_lift)
    )
    subphrases = F.array(
        *[F.regexp_replace("phrase", pattern, "") for pattern in (r"^\S+ ?", r" ?\S+$")]
    )
    longer_phrase_counts = (
        candidates.select(F.explode(subphrases).alias("phrase"), finding_count)
        .groupBy("phrase")
        .agg(F.max(finding_count).alias("in_longer"))
    )
    themes = (
        candidates.join(longer_phrase_counts, "phrase", "left")
        .where("2 * coalesce(in_longer, 0) <= in_findings")
        .select("phrase", F.col("phrase").alias("theme"))
    )
    tagged = skew_join(comment_ngrams.where("failed"), themes, "phrase", "left").select(
        *check_keys, "theme"
    )
    unmatched = (
        tagged.groupBy(*check_keys)
        .agg(F.count("theme").alias("themes"))
        .where("themes = 0")
    )
    findings = (
        tagged.where("theme IS NOT NULL")
        .distinct()
        .union(unmatched.select(*check_keys, F.lit(NO_THEME)))
    )
    return (
        join_headers(findings, audits.site_headers("observation_date"))
        .groupBy("site_id", utc_month("observation_date").alias("month"), "theme")
        .agg(
            F.count("*").alias("findings"),
            F.count_distinct("observation_id").alias("observations"),
        )
    )
