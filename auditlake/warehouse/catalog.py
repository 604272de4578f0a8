"""Warehouse catalog: a database of tables and views stored under a single root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.folders import Folder
from auditlake.functions.text import sql_string
from auditlake.schemas import STORED_TABLES, TableSpec
from auditlake.session import run_concurrently
from auditlake.settings import Settings, validate_environment
from auditlake.warehouse.commits import Commits, LoadId
from auditlake.warehouse.table import StoredTable
from auditlake.warehouse.views import VIEWS, view_name, view_sql


class Warehouse:
    """A warehouse rooted at ``location``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.folder = Folder(spark, location)
        self.database = f"`{settings.database}`"
        self._tables: dict[str, StoredTable] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_string(self.folder.path)}"
        )
        catalog_location = Folder(
            spark, unquote(spark.catalog.getDatabase(self.database).locationUri)
        )
        if catalog_location.path != self.folder.path:
            raise ValueError(
                f"database {settings.database} already lies at {catalog_location.path}"
            )

    def reopened(self) -> Warehouse:
        """Return a new instance with only the persisted state, as a later run would see it."""
        return Warehouse(self.spark, self.folder.path, self.settings)

    def table(self, spec: TableSpec) -> StoredTable:
        """Open a table, creating it if it does not exist."""
        if spec.name not in self._tables:
            table = StoredTable(
                self.spark,
                self.settings.adapt(spec),
                f"{self.database}.{spec.name}",
                self.folder / spec.name,
                self.settings.environment,
            )
            table.create()
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def has_table(self, spec: TableSpec) -> bool:
        """Return whether the table has ever been written to."""
        return self.folder.exists(f"{spec.name}/commits")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table, selecting the columns declared in its spec."""
        return self.table(spec).rows().select(spec.columns)

    def set_up(self, clock: datetime | None = None) -> None:
        """Create any of the six tables that are missing, then publish the environment's views.

        This is idempotent and preserves existing tables and rows, so it is safe to run before every job.
        """
        self.publish_views(self.settings.environment, clock)

    def publish_views(self, environment: str, clock: datetime | None = None) -> None:
        """Create or replace an environment's four views. They are not materialized."""
        validate_environment(environment)
        run_concurrently(self.spark, self.table, STORED_TABLES)
        statements = [
            f"CREATE OR REPLACE VIEW {self.database}.{view_name(report, environment)}"
            f" AS {view_sql(report, self.database, environment, clock)}"
            for report in VIEWS
        ]
        run_concurrently(self.spark, self.spark.sql, statements)

    def view(self, report: str, environment: str | None = None) -> DataFrame:
        """Read a report through its published view."""
        name = view_name(report, environment or self.settings.environment)
        return self.spark.table(f"{self.database}.{name}")

    def append_all(
        self, dfs_by_table: Mapping[TableSpec, DataFrame], load_id: LoadId | None = None
    ) -> None:
        """Append to multiple tables in a single load.

        All rows are staged and validated before any become visible; the tables then commit in the
        given order. Retrying an interrupted load with the same ``load_id`` completes it exactly once.
        """

        def stage_append(spec: TableSpec) -> Folder | None:
            table = self.table(spec)
            return None if table.has_taken(load_id) else table.draft(dfs_by_table[spec])

        for spec, staging_folder in zip(
            dfs_by_table, run_concurrently(self.spark, stage_append, dfs_by_table)
        ):
            if staging_folder:
                self.table(spec).commit_append(staging_folder, load_id)

    def remove_own_retired_folders(self) -> None:
        """Delete folders written by this process that the open tables no longer reference."""
        for table in list(self._tables.values()):
            table.remove_own_retired_folders()

    def retired_folders(self) -> list[str]:
        """List folders no longer referenced by any table. Those from earlier runs need manual deletion."""
        return [
            path
            for name in self.folder.names()
            for path in Commits(self.folder / name).retired_folders()
        ]

    def uncommitted_drafts(self) -> list[str]:
        """List staging folders from uncommitted writes. They are safe to delete when no job is running."""
        return [
            path
            for name in self.folder.names()
            for path in Commits(self.folder / name).uncommitted_drafts()
        ]

    def describe_tables(self, specs: Sequence[TableSpec] = STORED_TABLES) -> DataFrame:
        """Return the catalog metadata and non-null row count for each column of the given tables."""

        def describe_table(spec: TableSpec) -> DataFrame:
            table_df = self.read(spec)
            required_columns = (
                self.table(spec).catalog_property("required_columns").split(",")
            )
            column_structs = [
                f"struct('{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,"
                f" {name in required_columns} AS is_required, count({name}) AS filled_rows)"
                for position, (name, data_type) in enumerate(table_df.dtypes, start=1)
            ]
            stats_df = table_df.selectExpr(
                f"array({', '.join(column_structs)}) AS described"
            )
            return stats_df.select(
                F.lit(spec.name).alias("table_name"), F.inline("described")
            )

        return reduce(DataFrame.union, map(describe_table, specs))

    def describe_views(self, environments: Sequence[str]) -> DataFrame:
        """Return the current row count of each view in the given environments."""
        counts = [
            self.view(report, environment).select(
                F.lit(view_name(report, environment)).alias("view_name"),
                F.lit(environment).alias("environment"),
                F.count("*").alias("n_rows"),
            )
            for environment in environments
            for report in VIEWS
        ]
        return reduce(DataFrame.union, counts)
