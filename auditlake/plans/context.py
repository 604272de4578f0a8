"""Shared helpers for plans."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from auditlake.audits import Audits
from auditlake.schemas import TableSpec
from auditlake.scratch import create_scratch_folder
from auditlake.settings import Settings
from auditlake.sources.data_folder import DataFolder
from auditlake.sources.envelopes import Feed
from auditlake.warehouse.catalog import Warehouse

# Plans take the current time as a parameter. A fixed default makes their results reproducible.
CLOCK = datetime(2024, 1, 30, 12, tzinfo=UTC)


def read_production_audits(spark: SparkSession, data_dir: str) -> Audits:
    """Read the production records from a data folder."""
    return Audits(DataFolder(spark, data_dir).read)


def table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read all rows of a table from a data folder."""
    return DataFolder(spark, data_dir).read(spec)


def responses(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's saved responses from a data folder, ready for parsing."""
    return DataFolder(spark, data_dir).read_spread(feed.responses)


def new_warehouse(spark: SparkSession, **settings) -> Warehouse:
    """Create an empty, uniquely named warehouse in its own scratch folder, with any additional settings."""
    return Warehouse(
        spark,
        create_scratch_folder(spark, "warehouse").path,
        Settings("plan", uuid.uuid4().hex, **settings),
    )


def load_tables(warehouse: Warehouse, data_dir: str, *specs: TableSpec) -> Warehouse:
    """Copy tables from a data folder into a warehouse and return the warehouse."""
    warehouse.append_all(
        {spec: table(warehouse.spark, data_dir, spec) for spec in specs}
    )
    return warehouse
