"""Aggregations over high-cardinality keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.shares import estimate_row_bytes, target_partition_bytes

_BUCKETS = 4096


def aggregate_with_bounded_partitions(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    rows_per_task: int | None = 500_000,
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` with enough partitions to bound the groups per task.

    Partial aggregation holds every group of a scan split before the shuffle, which saves nothing when
    keys are nearly unique, and a well compressed split has tens of millions of them. So the rows are
    repartitioned first, to at most about ``rows_per_task`` per partition. With ``None``, partitions are
    sized in bytes instead, which suits keys that contain strings of arbitrary length.

    Repartitioning would send a hot key to a single task. An eager job therefore measures hash buckets of
    the keys, and skewed buckets fall back to a regular aggregation. The measurements affect performance
    but not the result. ``df`` is evaluated up to three times, so it should be cheap and deterministic.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    bucket_sizes = dict(
        df.groupBy(bucket)
        .agg(F.count("*") if rows_per_task else F.sum(estimate_row_bytes(df)))
        .collect()
    )
    target_size = rows_per_task or target_partition_bytes(
        df.sparkSession, sum(bucket_sizes.values())
    )
    skew_threshold = sum(bucket_sizes.values()) / _BUCKETS + target_size
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    min_partitions = math.ceil(
        sum(size for size in bucket_sizes.values() if size <= skew_threshold)
        / target_size
    )
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )

    non_skewed_df = (
        df.where(~bucket.isin(skewed_buckets))
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return (
        non_skewed_df.union(
            df.where(bucket.isin(skewed_buckets)).groupBy(*keys).agg(*aggregates)
        )
        if skewed_buckets
        else non_skewed_df
    )
