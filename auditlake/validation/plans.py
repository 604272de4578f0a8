"""Validation jobs for the load requests and settings documents in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.schemas import CONFIG_DOCUMENTS, LOAD_REQUESTS
from auditlake.sources.data_folder import DataFolder
from auditlake.validation import settings_documents as documents
from auditlake.validation.requests import rejected_requests


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load requests that are malformed or missing a required key."""
    return rejected_requests(DataFolder(spark, data_dir).read(LOAD_REQUESTS))


def validate_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settings documents with a missing or empty project, dataset or environment."""
    return documents.find_missing_required_settings(_read_submissions(spark, data_dir))


def validate_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settings that are present but have the wrong type."""
    return documents.find_violations(
        _read_submissions(spark, data_dir), documents.type_rules()
    )


def validate_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all missing keys and type mismatches in the settings documents."""
    return documents.find_violations(
        _read_submissions(spark, data_dir), documents.structure_rules()
    )


def validate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settings documents whose retention period is out of range."""
    return documents.find_violations(
        _read_submissions(spark, data_dir), [documents.retention_rule()]
    )


def validate_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings documents that name an unknown environment."""
    return documents.find_violations(
        _read_submissions(spark, data_dir), [documents.environment_rule()]
    )


def validate_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settings documents with too few or too many clustering columns."""
    return documents.find_violations(
        _read_submissions(spark, data_dir), [documents.clustering_rule()]
    )


def validate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all settings that violate a range, enum or list-size rule."""
    return documents.find_violations(
        _read_submissions(spark, data_dir), documents.value_rules()
    )


def validate_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation result per settings document."""
    return documents.validate_documents(_read_submissions(spark, data_dir))


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read_spread(CONFIG_DOCUMENTS)
