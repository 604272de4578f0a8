"""Groups of sites that are weak in the same checklist categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from auditlake.audits import Audits
from auditlake.operators.joins import skew_join
from auditlake.operators.ordered import sum_before, with_cumulative_columns
from auditlake.reports.compliance import compliance, site_category_totals, sum_columns
from auditlake.scratch import materialize, materialize_with_metrics
from auditlake.session import run_concurrently


def site_profile_clusters(
    audits: Audits, clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Each site's overall compliance, its cluster, and its distance from the cluster's mean.

    A site's profile holds, per category, its compliance there minus its overall compliance. That
    groups sites by where they are weak rather than by how good they are. K-means can get stuck on
    outliers, so the best of several starts is taken.
    """
    totals = materialize(site_category_totals(audits))
    sites = (
        totals.groupBy("site_id")
        .agg(*sum_columns("met", "checked"))
        .select("site_id", compliance())
    )
    gap = F.col("met") / F.col("checked") - F.col("compliance")
    profiles = materialize(skew_join(totals, sites, "site_id").withColumn("gap", gap))
    members = materialize(
        skew_join(profiles, _assign_clusters(profiles, clusters, restarts), "site_id")
    )
    return _centroid_distances(members).select(
        "site_id", "compliance", "cluster", "distance"
    )


def _assign_clusters(profiles: DataFrame, clusters: int, restarts: int) -> DataFrame:
    """Each site's ``cluster``. Every category has a dimension of its own, and profiles are sparse."""
    names = profiles.select("category_name").distinct()
    bucket = F.pmod(F.hash("category_name"), F.lit(1024))
    categories, found = materialize_with_metrics(
        with_cumulative_columns(
            names, [], ["category_name"], bucket, dimension=sum_before(F.lit(1))
        ),
        dimensions=F.count("*"),
    )
    if not found["dimensions"]:
        return profiles.select("site_id", F.lit(0).alias("cluster"))
    # SQL has no function that makes a sparse vector, but it can read one from JSON.
    sparse = f"array(struct(0 AS type, {found['dimensions']} AS size, cells.dimension AS indices, cells.gap AS values))"
    vectors = materialize(
        skew_join(profiles, categories, "category_name")
        .groupBy("site_id")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "gap"))).alias("cells"))
        .select(
            "site_id",
            F.from_json(F.to_json(F.expr(sparse)), ArrayType(VectorUDT()))[0].alias(
                "features"
            ),
        )
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters, seed=seed, maxIter=30, tol=1e-3, predictionCol="cluster"
        ).fit(vectors)

    models = run_concurrently(vectors.sparkSession, fit, range(restarts))
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(vectors).select("site_id", "cluster")


def _centroid_distances(members: DataFrame) -> DataFrame:
    """Each site's distance from its cluster's mean profile, without filling in absent categories.

    The squared distance is that of the all-zero profile, corrected for the site's own categories.
    """
    sizes = members.groupBy("cluster").agg(F.count_distinct("site_id").alias("sites"))
    centres = (
        members.groupBy("cluster", "category_name")
        .agg(F.sum("gap").alias("total"))
        .join(sizes, "cluster")
        .select(
            "cluster",
            "category_name",
            (F.col("total") / F.col("sites")).alias("centre"),
        )
    )
    gap, centre = F.col("gap"), F.col("centre")
    from_zero = centres.groupBy("cluster").agg(
        F.sum(centre * centre).alias("from_zero")
    )
    corrections = (
        skew_join(members, centres, ["cluster", "category_name"])
        .groupBy("site_id", "compliance", "cluster")
        .agg(F.sum(gap * (gap - 2 * centre)).alias("correction"))
    )
    squared = F.greatest(F.col("from_zero") + F.col("correction"), F.lit(0.0))
    return skew_join(corrections, from_zero, "cluster").withColumn(
        "distance", F.sqrt(squared)
    )
