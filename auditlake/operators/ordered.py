"""Window computations over groups that are too large for one task.

A regular window sorts each group in a single task. These operators split a group into buckets of
consecutive rows, process the buckets in parallel, and exchange one summary row per bucket. A bucket
expression must be non-decreasing in the sort order, like a timestamp truncated to the hour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.times import HOUR, time_bucket


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregate over preceding rows, or following rows if ``backward``. Excludes the current row."""

    value: Column
    aggregate: Callable[[str], Column]
    backward: bool = False
    if_none: int | None = None


def sum_before(value: Column) -> Scan:
    """Define a sum over preceding rows, which is 0 for the first row."""
    return Scan(value, F.sum, if_none=0)


def sum_after(value: Column) -> Scan:
    """Define a sum over following rows, which is 0 for the last row."""
    return Scan(value, F.sum, backward=True, if_none=0)


def max_before(value: Column) -> Scan:
    """Define a maximum over preceding rows. For increasing values, this is the previous non-null value."""
    return Scan(value, F.max)


def min_after(value: Column) -> Scan:
    """Define a minimum over following rows. For increasing values, this is the next non-null value."""
    return Scan(value, F.min, backward=True)


def with_cumulative_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    **scans: Scan,
) -> DataFrame:
    """Add one cumulative column per scan, computed within each group of ``keys``. Null keys form a group.

    The aggregate carried over from other buckets is prepended to each bucket as one temporary row.
    """

    def build_window_columns(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        columns = {}
        for name, scan in scans.items():
            window = Window.partitionBy(*partition_cols).orderBy(
                "is_own", *map(F.desc if scan.backward else F.asc, order_cols)
            )
            running_agg = scan.aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            columns[name] = F.coalesce(running_agg, F.lit(scan.if_none))
        return columns

    values = {name: scan.value for name, scan in scans.items()}
    bucketed_df = df.withColumns({"bucket": bucket, "is_own": F.lit(True), **values})
    carryover_df = (
        bucketed_df.groupBy(*keys, "bucket")
        .agg(
            F.lit(False).alias("is_own"),
            *[scan.aggregate(name).alias(name) for name, scan in scans.items()],
        )
        .withColumns(build_window_columns(keys, ["bucket"]))
    )
    return (
        bucketed_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(build_window_columns([*keys, "bucket"], order_by))
        .where("is_own")
        .drop("bucket", "is_own")
    )


def with_value_as_of(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join: add ``value_col`` from the key's latest version at or before each event's ``time_col``.

    Events and versions are unioned into one timeline, so no event matches more than one version.
    Timestamp ties resolve to the greatest value. Events before the first version get null.
    """
    changes = (
        versions.select(*keys, time_col, value_col)
        .distinct()
        .withColumn("version", F.struct(time_col, value_col))
    )
    timeline = events.withColumn("is_event", F.lit(True)).unionByName(
        changes.withColumn("is_event", F.lit(False)), allowMissingColumns=True
    )
    filled_df = with_cumulative_columns(
        timeline,
        keys,
        [time_col, "is_event"],
        time_bucket(time_col, HOUR),
        last=max_before(F.col("version")),
    )
    return filled_df.where("is_event").select(*events.columns, f"last.{value_col}")


def value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Return each group's distinct values, with the number of rows ``below``, ``equal`` and ``above``.

    Exact ranks and medians can be derived from these counts without sorting a group in a single task.
    """
    return with_cumulative_columns(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("equal")),
        keys,
        [value_col],
        F.floor(F.col(value_col) / bucket_width),
        below=sum_before(F.col("equal")),
        above=sum_after(F.col("equal")),
    )


def median_of_distribution(value_col: str) -> Column:
    """Aggregate a group's :func:`value_distribution` to its exact median.

    A middle value has at most half of the rows on either side of it. One or two values meet this
    condition, and the median is their mean.
    """
    is_middle_value = F.abs(F.col("below") - F.col("above")) <= F.col("equal")
    return F.avg(F.when(is_middle_value, F.col(value_col)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark turns the filter on the row number into a group limit that every task applies before the
    shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
