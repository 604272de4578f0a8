"""Estimates from mergeable sketches, for histories too large to count exactly on every request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits
from auditlake.functions.times import utc_day, utc_month
from auditlake.operators.joins import skew_join
from auditlake.reports import standard
from auditlake.reports.activity import normalized_auditor_email, entry_lag_hours
from auditlake.schemas import TableSpec, required
from auditlake.warehouse.catalog import Warehouse

# A HyperLogLog (HLL) sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

_SKETCH_COLUMNS = ("sites", "auditors", "observations")

DAILY_SKETCHES = TableSpec(
    "daily_sketches",
    (
        required("day", "date"),
        required("n_rows", "bigint"),
        *(required(c, "binary") for c in _SKETCH_COLUMNS),
    ),
    cluster_by=("day",),
)


def estimated_program_summary(audits: Audits) -> DataFrame:
    """Build the program report with approximate observation counts.

    Headers are aggregated to one HLL sketch per site, which avoids shuffling individual observation ids.
    """
    site_sketches = (
        standard.observation_occurrences(audits)
        .groupBy("site_id")
        .agg(
            F.hll_sketch_agg("observation_id", SKETCH_BITS).alias("sketch"),
            *standard.observation_date_range_aggs(),
        )
    )
    program_totals = (
        skew_join(audits.enrolments, site_sketches, "site_id")
        .groupBy("program_id")
        .agg(
            _merged_estimate("sketch").alias("total_observations"),
            *standard.merged_date_range_aggs(),
        )
    )
    return standard.build_program_report(audits, program_totals)


def daily_sketches(audits: Audits) -> DataFrame:
    """Build one bounded-size row of HLL sketches per day, for estimating distinct counts over any period."""
    sketch_inputs = dict(
        zip(
            _SKETCH_COLUMNS,
            (F.col("site_id"), normalized_auditor_email(), F.col("observation_id")),
        )
    )
    return audits.headers.groupBy(utc_day("observation_date").alias("day")).agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in sketch_inputs.items()
        ],
    )


def build_daily_sketches(audits: Audits, warehouse: Warehouse) -> None:
    """Rebuild the sketch table from :func:`daily_sketches`."""
    warehouse.table(DAILY_SKETCHES).replace(daily_sketches(audits))


def distinct_counts_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sites, auditors and observations per day, week and month using only the sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[_merged_estimate(c).alias(c) for c in _SKETCH_COLUMNS],
        )
    )


def entry_lag_quantiles(
    audits: Audits, percents: Sequence[int] = (50, 90, 95, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of the lag between an observation and each of its versions, per entry month.

    Each percentile is the lookback a fetch needs to capture that share of versions. The relative
    rank error is at most ``1 / accuracy``.
    """
    lag_percentiles = F.percentile_approx(
        entry_lag_hours(), [percent / 100 for percent in percents], accuracy
    )
    return (
        audits.headers.select("observation_id", "observation_date", "last_updated")
        .distinct()
        .groupBy(utc_month("last_updated").alias("month"))
        .agg(F.count("*").alias("versions"), lag_percentiles.alias("lag_hours"))
        .withColumn("percent", F.lit(list(percents)))
        .select("month", "versions", F.inline(F.arrays_zip("percent", "lag_hours")))
        .select("month", "percent", "versions", "lag_hours")
    )


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
    )
