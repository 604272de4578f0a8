"""Helpers that control where expensive per-row expressions are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column that is evaluated once per row, regardless of downstream use.

    Predicate pushdown through a plain projection inlines the projected expression into the filter,
    which would re-parse a JSON body for every condition. The optimizer cannot push such a filter
    through a generator, so the value is produced by exploding a one-element array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores when it is too small to have a Parquet row group per core.

    A scan with more partitions than cores is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
