"""Maintain the table of each organization's latest valid settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import skew_join
from auditlake.schemas import Field, TableSpec, required
from auditlake.scratch import staged
from auditlake.validation.settings_documents import (
    typed_settings,
    with_validation_results,
)
from auditlake.warehouse.catalog import Warehouse

_KEY = ("hco_id", "target")
_SETTINGS = (
    Field("config_id", "bigint"),
    Field("project_id", "string"),
    Field("dataset_id", "string"),
    Field("environment", "string"),
    Field("partition_expiration_days", "int"),
)
_KEYED_SETTINGS = (
    required("hco_id", "bigint"),
    required("target", "string"),
    *_SETTINGS,
)

ORGANIZATION_SETTINGS = TableSpec(
    "organization_settings", (*_KEYED_SETTINGS, required("rejected_since", "bigint"))
)

# The latest valid submission per key and any rejected submissions after it. Retaining these keeps
# the rejection count correct when submissions are duplicated or arrive out of order.
ACTIVE_SUBMISSIONS = TableSpec(
    "standing_submissions",
    (
        *_KEYED_SETTINGS,
        required("submitted_at", "timestamp"),
        required("is_valid", "boolean"),
    ),
)


def upsert_settings(submissions: DataFrame, warehouse: Warehouse) -> None:
    """Validate and upsert submitted settings. Invalid submissions never overwrite valid settings."""
    active_table = warehouse.table(ACTIVE_SUBMISSIONS)
    validated = with_validation_results(submissions).select(
        *_KEY, "config_id", *typed_settings(), "submitted_at", "is_valid"
    )
    is_valid = F.col("is_valid")
    sort_key = F.struct("submitted_at", "config_id")
    with staged(validated) as incoming:
        combined = active_table.rows().unionByName(incoming)
        last_valid = (
            combined.where(is_valid)
            .groupBy(*_KEY)
            .agg(F.max(sort_key).alias("last_valid"))
        )
        is_active = F.col("last_valid").isNull() | (sort_key >= F.col("last_valid"))
        active_table.replace(
            skew_join(combined, last_valid, _KEY, "left").where(is_active).distinct()
        )

    warehouse.table(ORGANIZATION_SETTINGS).replace(
        active_table.rows()
        .groupBy(*_KEY)
        .agg(
            *[
                F.max(F.when(is_valid, F.col(field.name))).alias(field.name)
                for field in _SETTINGS
            ],
            F.count_if(~is_valid).alias("rejected_since"),
        )
    )
