"""Joins on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join two DataFrames so that the rows of a hot key can be split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come straight
    from a shuffle and nothing downstream relies on the join's partitioning. Neither holds for the
    usual pattern here, a lookup that was just aggregated by the join key and facts that are
    aggregated next, so a hot site would silently end up in one task. Also joining on a hash of the
    keys forces dedicated shuffles, which restores skew handling without replicating the lookup.

    No broadcast hint is used: Spark broadcasts a side only when its size is below the threshold.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left, right = (
        df.withColumn("key_hash", F.hash(*keys)) for df in (fact_df, lookup_df)
    )
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skew_left_join(parent_df: DataFrame, child_df: DataFrame, key: str) -> DataFrame:
    """Left join parents to children when one parent may have a large fraction of all children.

    Spark can split only the preserved side of an outer join, which here is the small one. So this
    uses an inner join, which Spark can split, and unions it with the unmatched parents.
    """
    unmatched_df = skew_join(parent_df, child_df.select(key).distinct(), key, "anti")
    return unmatched_df.unionByName(
        skew_join(child_df, parent_df, key), allowMissingColumns=True
    )
