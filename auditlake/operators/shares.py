"""Partition rows by estimated in-memory size, which compressed file and shuffle sizes predict poorly."""

from __future__ import annotations

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The column that holds each row's target partition ID.
SHUFFLE_KEY = "share"

_MIN_PARTITION_BYTES = 4 << 20
_DEFAULT_PARTITION_BYTES = 32 << 20
_LARGEST_SHARE = 128 << 20


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size as eight bytes per column plus the byte length of its strings."""
    string_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    return sum(string_lengths, F.lit(8 * len(rows.columns)).cast("bigint"))


def target_partition_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the target partition size in bytes. Small inputs are spread across all cores.

    Up to the bypass merge threshold, Spark's shuffle writer streams rows directly to per-partition files.
    Above it, the writer buffers its input split and may spill. The target size therefore grows, up to a cap,
    to keep the partition count within the threshold.
    """
    sc = spark.sparkContext
    bypass_threshold = max(
        1, int(sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    )
    preferred_bytes = min(total_bytes / sc.defaultParallelism, _DEFAULT_PARTITION_BYTES)
    return math.ceil(
        min(
            max(preferred_bytes, total_bytes / bypass_threshold, _MIN_PARTITION_BYTES),
            _LARGEST_SHARE,
        )
    )


class BucketRangePartitioner:
    """Co-partitions both sides of a join into size-bounded ranges of consecutive buckets.

    A join that includes :data:`SHUFFLE_KEY` in its keys then needs no further shuffle, and its output keeps
    the range order. ``bucket`` is derived from the other join keys and takes one of a fixed set of integers.
    The constructor eagerly runs a job to measure the buckets in ``rows``; only those can be partitioned.
    """

    def __init__(self, rows: DataFrame, bucket: Column) -> None:
        spark = rows.sparkSession
        bucket_sizes = sorted(
            rows.groupBy(bucket).agg(F.sum(estimate_row_bytes(rows))).collect()
        )
        offsets = list(accumulate((size for _, size in bucket_sizes), initial=0))
        partition_bytes = target_partition_bytes(spark, offsets[-1])
        partition_ranges = {
            "bucket": [bucket_id for bucket_id, _ in bucket_sizes],
            "first_share": [start // partition_bytes for start in offsets[:-1]],
            "last_share": [(end - 1) // partition_bytes for end in offsets[1:]],
        }
        self._spans = spark.createDataFrame(
            pa.table(partition_ranges), "bucket int, first_share int, last_share int"
        )
        self._bucket = bucket
        self._tasks = max(1, math.ceil(offsets[-1] / partition_bytes))

    def deal(self, fact_df: DataFrame) -> DataFrame:
        """Assign each row to one of its bucket's partitions, salting hot keys to spread them out."""
        first = F.col("first_share")
        last = F.col("last_share")
        # Include the input partition ID in the salt so that even duplicate rows are spread across partitions.
        salt = F.hash(*fact_df.columns).cast("bigint") + F.spark_partition_id()
        return self._send(fact_df, (first + F.pmod(salt, last - first + 1)).cast("int"))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row to all of its bucket's partitions. Most buckets have only one."""
        return self._send(lookup_df, F.explode(F.sequence("first_share", "last_share")))

    def _send(self, rows: DataFrame, partition_id: Column) -> DataFrame:
        bucketed_df = rows.withColumn("bucket", self._bucket).join(
            F.broadcast(self._spans), "bucket"
        )
        return bucketed_df.select(
            *rows.columns, partition_id.alias(SHUFFLE_KEY)
        ).repartitionById(self._tasks, SHUFFLE_KEY)
