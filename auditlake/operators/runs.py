"""Runs of consecutive failures in each key's sequence of checks (gaps and islands).

The unit of work is a *segment*: zero or more failures, followed by the passing check that closed
them, if any. A single check is a segment, and adjacent segments merge into longer ones.
Merging first within each time slot and then across slots means that no task ever holds a key's
whole history, only one slot of it or at most two segments per slot.

Segment columns, besides the keys: ``started_at`` and ``first_id`` (of the first check),
``failures``, ``last_failed_at`` and ``closed_at``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.times import HOUR, time_bucket


def failure_runs(
    checks: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    is_failure: Column,
) -> DataFrame:
    """Return one segment per maximal run of failures. A key's checks are ordered by time, then by unique id."""
    return merge_slot_segments(
        build_slot_segments(checks, keys, time_col, id_col, is_failure), keys
    )


def build_slot_segments(
    checks: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    is_failure: Column,
    slot_duration: timedelta = HOUR,
) -> DataFrame:
    """Merge checks into segments per time slot. ``at_edge`` flags segments that may cross a slot boundary."""
    check_segments = checks.select(
        *keys,
        F.col(time_col).alias("started_at"),
        F.col(id_col).alias("first_id"),
        is_failure.cast("bigint").alias("failures"),
        F.when(is_failure, F.col(time_col)).alias("last_failed_at"),
        F.when(~is_failure, F.col(time_col)).alias("closed_at"),
    )
    return (
        _merge_adjacent_segments(
            check_segments, keys, time_bucket("started_at", slot_duration)
        )
        .withColumn("at_edge", F.expr("closed_before = 0 OR closed_at IS NULL"))
        .where("at_edge OR failures > 0")
        .drop("closed_before")
    )


def merge_slot_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the output of :func:`build_slot_segments` into complete runs. Only boundary segments need merging."""
    runs = _merge_adjacent_segments(
        segments, keys, F.when(~F.col("at_edge"), F.col("first_id"))
    )
    return runs.where("failures > 0").drop("closed_before")


def _merge_adjacent_segments(
    segments: DataFrame, keys: Sequence[str], scope: Column
) -> DataFrame:
    """Within each key and scope, merge consecutive segments up to and including the next closed one."""
    window = Window.partitionBy(*keys, "scope").orderBy("started_at", "first_id")
    position_cols = {
        "closed_before": F.count("closed_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "is_first": F.lag(F.col("closed_at").isNotNull(), default=True).over(window),
    }
    return (
        segments.withColumn("scope", scope)
        .withColumns(position_cols)
        .groupBy(*keys, "scope", "closed_before")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max_by("first_id", "is_first").alias("first_id"),
            F.sum("failures").alias("failures"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.max("closed_at").alias("closed_at"),
        )
        .drop("scope")
    )
