"""Fill in missing site IDs on stored headers so that site and program reports include them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.loads.merge import OBSERVATION_KEY
from auditlake.operators.joins import skew_join
from auditlake.schemas import HEADERS
from auditlake.scratch import materialize
from auditlake.sources.envelopes import WINDOW, validate_responses, extract_valid_rows
from auditlake.warehouse.table import StoredTable

# Sources for resolving an observation's site, most reliable first: its other header versions, the valid
# responses that contained it, and its tracer (checklist), unless the tracer is shared across sites.
SOURCES = ("version", "response", "tracer")


def fill_missing_sites(
    headers_table: StoredTable, window_responses_df: DataFrame, tracers_df: DataFrame
) -> DataFrame:
    """Fill each null ``site_id`` from the highest-priority source with a match, if that match is unambiguous.

    Only the affected daily partitions are rewritten, in a single commit, and the operation is idempotent.
    Returns one row per observation that was missing a site: its ``missing_rows``, the ``source`` and its
    number of ``candidates``, and the resolved ``site_id``, if any.
    """
    report_df = materialize(
        site_evidence(headers_table.rows(), window_responses_df, tracers_df)
    )
    resolved_df = report_df.dropna(subset="site_id").select(
        *OBSERVATION_KEY, F.col("site_id").alias("found_site")
    )
    is_site_missing = F.col("site_id").isNull()
    if days := headers_table.partitions_of(
        skew_join(
            headers_table.rows().where(is_site_missing),
            resolved_df,
            OBSERVATION_KEY,
            "semi",
        )
    ):
        stored_df = headers_table.rows(days)
        filled_df = skew_join(
            stored_df.where(is_site_missing), resolved_df, OBSERVATION_KEY, "left"
        )
        filled_df = filled_df.withColumn("site_id", F.col("found_site")).drop(
            "found_site"
        )
        headers_table.replace(
            stored_df.where(~is_site_missing).unionByName(filled_df), days
        )
    return report_df


def site_evidence(
    headers_df: DataFrame, window_responses_df: DataFrame, tracers_df: DataFrame
) -> DataFrame:
    """Return the :func:`fill_missing_sites` report as a dry run, without modifying any table."""
    key_cols = list(OBSERVATION_KEY)
    missing_df = materialize(
        headers_df.where("site_id IS NULL")
        .groupBy(key_cols)
        .agg(F.count("*").alias("missing_rows"))
    )
    versions_df = materialize(
        skew_join(
            headers_df.select(*key_cols, "tracer_id", "site_id"),
            missing_df,
            key_cols,
            "semi",
        ).distinct()
    )
    response_sites_df = extract_valid_rows(
        validate_responses(window_responses_df, WINDOW), HEADERS
    ).select(*key_cols, "site_id")
    tracer_sites_df = (
        tracers_df.where(~F.col("is_locked_system_tracer"))
        .select("environment", "tracer_id", "site_id")
        .distinct()
    )
    candidate_dfs = [
        versions_df.dropna(subset="site_id"),
        skew_join(response_sites_df, missing_df, key_cols, "semi"),
        skew_join(
            versions_df.drop("site_id"), tracer_sites_df, ["environment", "tracer_id"]
        ),
    ]
    best_match_df = (
        reduce(
            DataFrame.union,
            [
                df.select(*key_cols, "site_id", F.lit(rank).alias("rank"))
                for rank, df in enumerate(candidate_dfs)
            ],
        )
        .groupBy(*key_cols, "rank")
        .agg(
            F.count_distinct("site_id").alias("candidates"),
            F.min("site_id").alias("site_id"),
        )
        .groupBy(key_cols)
        .agg(F.min(F.struct("rank", "candidates", "site_id")).alias("best"))
    )
    return missing_df.join(best_match_df, key_cols, "left").select(
        "environment",
        "observation_id",
        "missing_rows",
        F.get(F.lit(list(SOURCES)), "best.rank").alias("source"),
        F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.site_id")).alias("site_id"),
    )
