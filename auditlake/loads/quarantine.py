"""Quarantine data that fails to load so that it can be corrected at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.columns import with_column_evaluated_once
from auditlake.schemas import WINDOW_RESPONSES, TableSpec, required
from auditlake.sources.envelopes import Feed, validate_responses, raw_records
from auditlake.sources.records import field_errors_sql
from auditlake.warehouse.catalog import Warehouse

BAD_RECORDS = TableSpec(
    "quarantined_records",
    (
        required("feed", "string"),
        required("response_id", "bigint"),
        required("table_name", "string"),
        required("position", "int"),
        required("record_json", "string"),
        required("faults", "array<struct<field: string, fault: string>>"),
    ),
)

REJECTED_RESPONSES = WINDOW_RESPONSES.named("quarantined_responses").extended(
    required("fault", "string")
)


def find_bad_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return each record that fails schema validation, with its source, raw JSON and all field errors.

    Field-level errors require validating each value separately, so only invalid responses are inspected.
    """
    invalid_responses = validate_responses(responses, feed).where(
        F.col("fault").isin("shape", "record")
    )
    records = raw_records(invalid_responses, feed, "response_id")
    when_clauses = " ".join(
        f"WHEN '{spec.name}' THEN {field_errors_sql('fields', spec)}"
        for spec in feed.tables
    )
    return (
        with_column_evaluated_once(
            records, "faults", F.expr(f"CASE table_name {when_clauses} END")
        )
        .where(F.array_size("faults") > 0)
        .withColumn("feed", F.lit(feed.name))
        .select(BAD_RECORDS.columns)
    )


def quarantine_records(
    responses: DataFrame, feed: Feed, warehouse: Warehouse, load_id: str | None = None
) -> None:
    """Append the feed's bad records to the quarantine table."""
    warehouse.table(BAD_RECORDS).append(find_bad_records(responses, feed), load_id)


def read_quarantine_errors(warehouse: Warehouse) -> DataFrame:
    """Return one row per invalid field of each quarantined record."""
    return warehouse.read(BAD_RECORDS).select(
        "response_id", "table_name", "position", F.inline("faults")
    )
