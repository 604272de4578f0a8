"""Entity resolution for facilities that appear under multiple site ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits
from auditlake.functions.text import normalized
from auditlake.operators.components import component_roots, shared_key_edges
from auditlake.operators.joins import skew_join

_ZIP_DIGITS = 5


def site_identity_groups(audits: Audits) -> DataFrame:
    """Return each site with its group id (the lowest site id in the group) and group size.

    Sites match on organization and name (a relocated facility) or on address and zip code (a
    re-registered facility). Any version of a site can match, and matches are transitive.
    """

    def build_match_key(kind: str, scope: Column, text: Column) -> Column:
        is_complete = scope.isNotNull() & text.isNotNull()
        return F.when(
            is_complete,
            F.struct(
                F.lit(kind).alias("kind"), scope.alias("scope"), text.alias("text")
            ),
        )

    match_keys = F.array(
        build_match_key(
            "name", F.col("hco_id").cast("string"), normalized("site_name")
        ),
        build_match_key(
            "address",
            F.substring(normalized("zip"), 1, _ZIP_DIGITS),
            normalized("address"),
        ),
    )
    site_match_keys = audits.sites.select(
        "site_id", F.explode(F.array_compact(match_keys)).alias("clue")
    )
    roots = component_roots(shared_key_edges(site_match_keys, "site_id", "clue")).toDF(
        "site_id", "root"
    )

    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    site_groups = (
        audits.sites.select("site_id")
        .distinct()
        .join(roots, "site_id", "left")
        .withColumn("group_id", F.coalesce("root", "site_id"))
    )
    return (
        skew_join(site_groups, group_sizes, "group_id", "left")
        .select("site_id", "group_id", "group_size")
        .fillna({"group_size": 1})
    )
