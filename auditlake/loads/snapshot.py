"""Full-refresh load of the enrolment summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.folders import Folder
from auditlake.loads.audit import LOAD_AUDIT, build_snapshot_audit, summarize_snapshots
from auditlake.schemas import SUMMARY
from auditlake.scratch import staged
from auditlake.session import run_concurrently
from auditlake.sources.envelopes import (
    SNAPSHOT,
    is_valid_response,
    validate_responses,
    extract_valid_rows,
)
from auditlake.warehouse.catalog import Warehouse

_LOAD_PREFIX = "snapshot-"


def snapshot_load_id(snapshot_id: int) -> str:
    """Return the load ID that marks a snapshot as applied to the summary table."""
    return f"{_LOAD_PREFIX}{snapshot_id}"


def apply_snapshots(responses: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the summary table with each valid snapshot in order and write audit records.

    A snapshot is valid only if all its responses are valid; it then replaces the rows of all
    environments at once. Snapshots no newer than the last one applied are skipped, so reruns are
    idempotent and a late-arriving snapshot cannot roll the table back.

    Returns the number of rejected snapshots newer than the last one applied.
    """
    summary_table = warehouse.table(SUMMARY)
    audit_table = warehouse.table(LOAD_AUDIT)
    snapshot_id_col = F.col("snapshot_id")
    applied_ids = [
        int(load_id.removeprefix(_LOAD_PREFIX))
        for load_id in summary_table.loads()
        if load_id.startswith(_LOAD_PREFIX)
    ]
    is_newer = snapshot_id_col > max(applied_ids) if applied_ids else F.lit(True)

    with staged(
        validate_responses(responses, SNAPSHOT, warehouse.settings.environment).drop(
            "body"
        )
    ) as validated:

        def stage_snapshot(snapshot_id: int) -> Folder:
            return summary_table.draft(
                extract_valid_rows(
                    validated.where(snapshot_id_col == snapshot_id), SUMMARY
                )
            )

        outcomes = summarize_snapshots(validated)
        # Collect only one row per new snapshot; the records stay on the executors.
        new_snapshots = sorted(
            outcomes.where(is_newer)
            .select(snapshot_id_col, is_valid_response())
            .collect()
        )
        pending_ids = [
            snapshot_id for snapshot_id, is_valid in new_snapshots if is_valid
        ]
        for snapshot_id, staged_folder in zip(
            pending_ids, run_concurrently(warehouse.spark, stage_snapshot, pending_ids)
        ):
            summary_table.commit_replace(
                staged_folder, None, snapshot_load_id(snapshot_id)
            )

        rejected_or_applied = outcomes.where(
            ~is_valid_response() | snapshot_id_col.isin(applied_ids + pending_ids)
        )
        existing_audit = audit_table.rows().where(F.col("feed") == SNAPSHOT.name)
        audit_table.append(
            build_snapshot_audit(rejected_or_applied).join(
                existing_audit, ["run_id", "success"], "anti"
            )
        )
    return sum(
        not pending_ids or snapshot_id > pending_ids[-1]
        for snapshot_id, _ in new_snapshots
    )
