"""Change history reports for enrolments, accreditations, observations and settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits
from auditlake.functions.json_values import value_at
from auditlake.functions.times import HOUR, time_bucket
from auditlake.operators.joins import skew_join
from auditlake.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_cumulative_columns,
)
from auditlake.operators.versions import changed_columns, version_sort_key
from auditlake.schemas import HEADERS, SITES, SUMMARY, Field, TableSpec, required
from auditlake.scratch import materialize
from auditlake.sources.envelopes import (
    MASTER,
    SNAPSHOT,
    is_valid_response,
    validate_responses,
    extract_valid_rows,
)
from auditlake.validation.settings_documents import (
    REQUIRED_KEYS,
    with_validation_results,
)

ACCREDITATION_HISTORY = TableSpec(
    "accreditation_history",
    (
        required("site_id", "bigint"),
        Field("accreditation_status", "string"),
        required("valid_from", "timestamp"),
        Field("valid_to", "timestamp"),
        required("n_observations", "bigint"),
    ),
    cluster_by=("site_id", "valid_from"),
)


def snapshot_changes(summary_responses: DataFrame) -> DataFrame:
    """Return enrolments that were added, removed or changed licence between consecutive valid snapshots.

    Each enrolment is keyed by both its own snapshot and the next one, so a single aggregation
    computes all the diffs.
    """
    records = F.transform(
        f"{SUMMARY.name}_rows",
        lambda row: F.struct(
            row["site_id"], row["program_id"], row["has_active_license"]
        ),
    )
    validated = materialize(
        validate_responses(summary_responses, SNAPSHOT).select(
            "snapshot_id", "fault", records.alias("records")
        )
    )
    snapshot_id = F.col("snapshot_id")
    valid_snapshots = (
        validated.groupBy(snapshot_id)
        .agg(F.bool_and(is_valid_response()).alias("sound"))
        .where("sound")
    )
    snapshot_sequence = with_cumulative_columns(
        valid_snapshots,
        ["sound"],
        ["snapshot_id"],
        F.shiftright(snapshot_id, 16),
        previous=max_before(snapshot_id),
        following=min_after(snapshot_id),
    )

    def build_pair(later_col: str, earlier_col: str) -> Column:
        return F.struct(
            F.col(later_col).alias("later"),
            F.col(earlier_col).alias("previous_snapshot_id"),
        )

    snapshot_pairs = snapshot_sequence.select(
        snapshot_id,
        F.inline(
            F.array(
                build_pair("snapshot_id", "previous"),
                build_pair("following", "snapshot_id"),
            )
        ),
    ).dropna()
    enrolments = validated.select(snapshot_id, F.inline("records")).dropna(
        subset=["site_id", "program_id"]
    )

    has_active_license = F.col("has_active_license").eqNullSafe(True)
    is_later = snapshot_id == F.col("later")
    was_licensed = F.col("was_licensed")
    is_licensed = F.col("is_licensed")
    change_type = (
        F.when(was_licensed.isNull(), "added")
        .when(is_licensed.isNull(), "removed")
        .when(is_licensed, "license_gained")
        .otherwise("license_lost")
    )
    group_keys = ["previous_snapshot_id", "site_id", "program_id"]
    return (
        skew_join(enrolments, snapshot_pairs, "snapshot_id")
        .groupBy("later", *group_keys)
        .agg(
            F.bool_or(F.when(~is_later, has_active_license)).alias("was_licensed"),
            F.bool_or(F.when(is_later, has_active_license)).alias("is_licensed"),
        )
        .where(~was_licensed.eqNullSafe(is_licensed))
        .select(
            F.col("later").alias("snapshot_id"),
            *group_keys,
            change_type.alias("change"),
            was_licensed,
            is_licensed,
        )
    )


def accreditation_history(audits: Audits, master_responses: DataFrame) -> DataFrame:
    """Build each site's accreditation status history (SCD Type 2), with distinct observations per period.

    Observations are assigned to periods by unioning them with the status changes into one timeline,
    which avoids a range join between every header and every period of its site.
    """
    fetched_sites = extract_valid_rows(
        validate_responses(master_responses, MASTER, audits.environment), SITES
    )
    status = F.col("accreditation_status")
    event_time = F.col("time")
    versions = materialize(
        audits.sites.select(SITES.columns)
        .union(audits.in_environment(fetched_sites))
        .groupBy("site_id", F.col("last_updated").alias("time"))
        .agg(F.max(status).alias("accreditation_status"))
    )
    versions_with_previous = with_cumulative_columns(
        versions,
        ["site_id"],
        ["time"],
        time_bucket(event_time, HOUR),
        previous=max_before(F.struct(event_time, status)),
    )
    is_change = F.col("previous").isNull() | ~status.eqNullSafe(
        F.col("previous.accreditation_status")
    )
    status_changes = materialize(
        versions_with_previous.where(is_change).select("site_id", event_time, status)
    )

    # Status changes have a null observation id, so they sort before observations with the same timestamp.
    observations = audits.headers.where(F.col("site_id").isNotNull()).select(
        "site_id", F.col("observation_date").alias("time"), "observation_id"
    )
    changed_at = F.when(F.col("observation_id").isNull(), event_time)
    timeline = with_cumulative_columns(
        status_changes.unionByName(observations.distinct(), allowMissingColumns=True),
        ["site_id"],
        ["time", "observation_id"],
        time_bucket(event_time, HOUR),
        last_change=max_before(changed_at),
        next_change=min_after(changed_at),
    )
    return (
        timeline.withColumn("valid_from", F.coalesce(changed_at, "last_change"))
        .where(F.col("valid_from").isNotNull())
        .groupBy("site_id", "valid_from")
        .agg(
            F.max(status).alias("accreditation_status"),
            F.min("next_change").alias("valid_to"),
            F.count_distinct("observation_id").alias("n_observations"),
        )
        .select(ACCREDITATION_HISTORY.columns)
    )


def header_revision_log(audits: Audits) -> DataFrame:
    """Return each observation revision with its version number, author and changed columns.

    Versions are numbered using only ids and timestamps; the wide rows are joined back only for
    versions that have a predecessor.
    """
    version_keys = ["observation_id", "last_updated"]
    versions = audits.headers.groupBy(*version_keys).agg(
        F.max(version_sort_key(HEADERS.columns, version_keys)).alias("new")
    )
    revisions = with_cumulative_columns(
        audits.headers.select(*version_keys).distinct(),
        ["observation_id"],
        ["last_updated"],
        time_bucket("last_updated", HOUR),
        earlier=sum_before(F.lit(1)),
        previous_updated=max_before(F.col("last_updated")),
    )
    return (
        revisions.join(versions, version_keys)
        .join(
            versions.toDF("observation_id", "previous_updated", "old"),
            ["observation_id", "previous_updated"],
        )
        .select(
            "observation_id",
            (F.col("earlier") + 1).cast("int").alias("version"),
            "last_updated",
            "previous_updated",
            "new.updated_by_email",
            changed_columns(
                "new", "old", [c for c in HEADERS.columns if c not in version_keys]
            ).alias("changed_columns"),
        )
    )


def settings_change_log(submissions: DataFrame) -> DataFrame:
    """Return each setting changed by a valid submission, with its old and new values as strings.

    Each submission is compared with the previous valid one for the same organization and target.
    Invalid submissions never took effect and are ignored.
    """
    partition_keys = ["hco_id", "target"]
    order_cols = ["submitted_at", "config_id"]
    leaf_paths = [
        path for path, expected_type in REQUIRED_KEYS.items() if expected_type != "dict"
    ]
    settings_sql = ", ".join(
        f"struct('{path}' AS path, {value_at(path, 'string')} AS value)"
        for path in leaf_paths
    )
    valid_submissions = materialize(
        with_validation_results(submissions)
        .where("is_valid")
        .selectExpr(*partition_keys, *order_cols, f"array({settings_sql}) AS settings")
    )
    previous = max_before(
        F.struct(*order_cols, F.col("settings.value").alias("values"))
    )
    return (
        with_cumulative_columns(
            valid_submissions,
            partition_keys,
            order_cols,
            time_bucket("submitted_at", HOUR),
            before=previous,
        )
        .select("*", F.posexplode("settings").alias("position", "setting"))
        .selectExpr(
            *partition_keys,
            *order_cols,
            "before.config_id AS previous_config_id",
            "setting.path",
            "before.values[position] AS old_value",
            "setting.value AS new_value",
        )
        .where("old_value <> new_value")
    )
