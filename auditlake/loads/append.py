"""Append-only loads for observation date windows, master data, and already typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from auditlake.loads.audit import LOAD_AUDIT, build_response_audit
from auditlake.scratch import materialize, staged
from auditlake.sources.envelopes import Feed, validate_responses, extract_valid_rows
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.constraints import null_report
from auditlake.warehouse.table import StoredTable


def append_responses(
    responses_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    load_id: str | None = None,
) -> int:
    """Append the records from valid responses to the feed's tables, and audit each response.

    Responses are validated as a unit: one invalid record excludes the response from every table. Records
    are not deduplicated, so a window fetched twice is stored twice. Pass a ``load_id`` to make a *run*
    idempotent. Returns the number of rejected responses.
    """
    parsed_df = validate_responses(
        responses_df, feed, warehouse.settings.environment
    ).drop("body")
    metrics = Observation()
    with staged(
        parsed_df.observe(metrics, F.count("fault").alias("refused"))
    ) as validated_df:
        dfs_by_table = {
            spec: extract_valid_rows(validated_df, spec, "response_id")
            for spec in feed.tables
        }
        warehouse.append_all(
            dfs_by_table | {LOAD_AUDIT: build_response_audit(validated_df, feed)},
            load_id,
        )
    return metrics.get["refused"]


def validate_and_append(df: DataFrame, table: StoredTable) -> DataFrame:
    """Append ``df`` only if no required column contains a null, and return the null counts.

    Validation reads only the required columns and runs before anything is written.
    """
    report_df = materialize(null_report(df, table.spec))
    if report_df.head()["write_accepted"]:
        table.append(df)
    return report_df
