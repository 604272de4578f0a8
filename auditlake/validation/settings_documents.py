"""Validation of the settings documents submitted by organizations.

Each submission is a row with a ``config_id`` and the raw JSON in ``body``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_values import DOCUMENT, integer_at, string_at, value_at
from auditlake.schemas import MAX_CLUSTER_COLUMNS, STORED_TABLES
from auditlake.settings import (
    ENVIRONMENTS,
    MAX_RETENTION_DAYS,
    MIN_RETENTION_DAYS,
    Settings,
)
from auditlake.validation import rules

# Required keys in a settings document and their expected types.
REQUIRED_KEYS = {
    "gcp": "dict",
    "gcp.project_id": "str",
    "gcp.dataset_id": "str",
    "gcp.location": "str",
    "gcp.batch_size": "int",
    "gcp.timeout_seconds": "int",
    "gcp.bigquery": "dict",
    "gcp.bigquery.dataset_retention_days": "int",
    "gcp.bigquery.partition_expiration_days": "int",
    "gcp.bigquery.default_clustering_fields": "list",
    "gcp.bigquery.environment": "str",
    "audit_api": "dict",
    "audit_api.cloud_functions": "dict",
    "audit_api.cloud_functions.auth_function_url": "str",
    "audit_api.cloud_functions.summary_function_url": "str",
    "audit_api.cloud_functions.details_function_url": "str",
}

PROJECT = "gcp.project_id"
DATASET = "gcp.dataset_id"
ENVIRONMENT = "gcp.bigquery.environment"
RETENTION = "gcp.bigquery.partition_expiration_days"
CLUSTERING = "gcp.bigquery.default_clustering_fields"

# Settings required to create any table, with the labels used in error messages.
REQUIRED_SETTING_LABELS = {
    PROJECT: "Project ID",
    DATASET: "Dataset ID",
    ENVIRONMENT: "Environment",
}


def type_rules() -> list[str]:
    """Build rules that check the type of each required key, if present."""
    return [rules.has_type(path, expected) for path, expected in REQUIRED_KEYS.items()]


def structure_rules() -> list[str]:
    """Build rules that check the presence and type of each required key. Extra keys are allowed."""
    return [rules.has_key(path) for path in REQUIRED_KEYS] + type_rules()


def retention_rule() -> str:
    return rules.in_range(RETENTION, MIN_RETENTION_DAYS, MAX_RETENTION_DAYS)


def environment_rule() -> str:
    return rules.one_of(ENVIRONMENT, ENVIRONMENTS)


def clustering_rule() -> str:
    return rules.list_of_size(CLUSTERING, 1, MAX_CLUSTER_COLUMNS)


def value_rules() -> list[str]:
    """Build rules that check the retention period, environment and clustering list."""
    return [retention_rule(), environment_rule(), clustering_rule()]


def find_violations(submissions: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Return violations of the given rules, skipping malformed documents."""
    parsed_df = rules.with_parsed_documents(submissions).where(
        F.col(DOCUMENT).isNotNull()
    )
    return rules.list_violations(parsed_df, "config_id", checks)


def find_missing_required_settings(submissions: DataFrame) -> DataFrame:
    """Report documents, including malformed ones, that lack a setting required to create tables."""
    parsed_df = rules.with_parsed_documents(submissions)
    return rules.list_violations(
        parsed_df, "config_id", [rules.all_non_empty(REQUIRED_SETTING_LABELS)]
    )


def with_validation_results(submissions: DataFrame) -> DataFrame:
    """Add ``is_valid``, the first ``failed_stage`` and that stage's ``n_errors``.

    The stages are ``parse``, ``structure`` and ``value``. Errors after the first failed stage are
    not counted, since they would only cascade from the earlier failure.
    """
    error_counts = {
        "parse": f"int({DOCUMENT} IS NULL)",
        "structure": rules.violation_count_sql(structure_rules()),
        "value": rules.violation_count_sql(value_rules()),
    }
    counts_df = rules.with_parsed_documents(submissions).withColumns(
        {k: F.expr(v) for k, v in error_counts.items()}
    )
    failed_stage = F.coalesce(
        *[F.when(F.col(stage) > 0, stage) for stage in error_counts]
    )
    return counts_df.withColumns(
        {
            "is_valid": failed_stage.isNull(),
            "failed_stage": failed_stage,
            "n_errors": F.coalesce(*map(F.nullifzero, error_counts), F.lit(0)),
        }
    ).drop(*error_counts)


def validate_documents(submissions: DataFrame) -> DataFrame:
    """Return one validation result per document. Malformed documents never fail the job."""
    return with_validation_results(submissions).select(
        "config_id", "is_valid", "failed_stage", "n_errors"
    )


def typed_settings() -> list[Column]:
    """Extract the settings of a valid document as typed columns."""
    return [
        F.expr(string_at(PROJECT)).alias("project_id"),
        F.expr(string_at(DATASET)).alias("dataset_id"),
        F.expr(string_at(ENVIRONMENT)).alias("environment"),
        F.expr(integer_at(RETENTION))
        .try_cast("int")
        .alias("partition_expiration_days"),
    ]


def settings_from_document(spark: SparkSession, json_text: str) -> Settings:
    """Parse a document into warehouse settings, or raise ``ValueError`` listing its errors.

    The document has one clustering list for all tables, but the tables share few columns. Each
    clustered table uses the listed columns found in its schema, or its defaults if none match.
    """
    parsed_df = rules.with_parsed_documents(
        spark.range(1).select(F.lit(json_text).alias("body"))
    )
    row = parsed_df.select(
        F.col(DOCUMENT).isNull().alias("unreadable"),
        F.expr(rules.violations_sql(structure_rules())).alias("structure"),
        F.expr(rules.violations_sql(value_rules())).alias("values"),
        F.expr(value_at(CLUSTERING, "array<string>")).alias("clustering"),
        *typed_settings(),
    ).head()
    if row["unreadable"]:
        raise ValueError("the settings are not a JSON object")
    if errors := row["structure"] or row["values"]:
        raise ValueError("; ".join(error["message"] for error in errors))
    cluster_columns = dict.fromkeys(row["clustering"])
    columns_by_table = {
        t.name: [c for c in cluster_columns if c in t.columns]
        for t in STORED_TABLES
        if t.cluster_by
    }
    return Settings(
        row["project_id"],
        row["dataset_id"],
        row["environment"],
        row["partition_expiration_days"],
        {name: columns for name, columns in columns_by_table.items() if columns},
    )
