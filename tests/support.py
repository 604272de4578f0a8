"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from auditlake import Audits, Warehouse, schemas
from auditlake.schemas import TableSpec
from auditlake.warehouse.table import StoredTable

ALL_TABLES = (
    *schemas.STORED_TABLES,
    schemas.LOAD_REQUESTS,
    schemas.WINDOW_RESPONSES,
    schemas.SUMMARY_RESPONSES,
    schemas.MASTER_RESPONSES,
    schemas.CONFIG_DOCUMENTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_VALUES = {
    "bigint": 1,
    "string": "x",
    "boolean": True,
    "timestamp": "2024-01-01",
}


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, filling omitted required columns with defaults.

    Timestamps may be ISO 8601 strings. Dict and list bodies are serialized to JSON.
    """
    assert {name for row in rows for name in row} <= set(spec.columns)

    def resolve_value(row: dict, field: schemas.Field):
        default = {"environment": "production", "http_status": 200}.get(field.name)
        value = row.get(
            field.name,
            default or (_DEFAULT_VALUES[field.type] if field.required else None),
        )
        if field.name == "body" and isinstance(value, (dict, list)):
            return json.dumps(value)
        return (
            utc_time(value)
            if field.type == "timestamp" and isinstance(value, str)
            else value
        )

    return pa.table(
        {
            f.name: pa.array([resolve_value(r, f) for r in rows], _ARROW_TYPES[f.type])
            for f in spec.fields
        }
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from partial rows using :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(spec, rows))


def make_audits(spark: SparkSession, tables: dict[TableSpec, list[dict]]) -> Audits:
    """Build a production :class:`Audits` from the given rows. Omitted tables are empty."""
    return Audits(lambda spec: make_df(spark, spec, tables.get(spec, [])))


def add_file(data_dir: Path, spec: TableSpec, rows: list[dict] | pa.Table) -> None:
    """Write a new Parquet part file for a table in the data directory."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(spec, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def values(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of bare values if exactly one column is specified."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(row[0] if len(columns) == 1 else row for row in rows)


def multiset(*rows) -> Counter:
    """Build a multiset of expected rows for order-independent comparison."""
    return Counter(rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After a collect, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its Parquet scans."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def bytes_shuffled(df: DataFrame) -> int:
    """Execute the query and return the total shuffle bytes written."""
    return _sum_plan_metric(df, "Exchange", "shuffleBytesWritten")


def list_data_files(table: StoredTable) -> set[Path]:
    """Return all non-empty Parquet files in the table directory, including unreferenced ones."""
    return {
        path
        for path in local_path(table.folder.path).rglob("*.parquet")
        if pq.read_metadata(path).num_rows
    }


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for spec in ALL_TABLES:
        path = Path(data_dir) / f"{spec.name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(spec.name)
    return connection


def assert_same_as_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type.id == expected_field.type.id, (
            actual_field,
            expected_field,
        )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at(owner: type, method: str, call: int = 1) -> Iterator[list]:
    """Patch a method to raise :class:`SimulatedCrash` instead of running the given call. Yield the recorded calls."""
    original, calls = getattr(owner, method), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_on_nth_call):
        yield calls


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as if the process had restarted with a non-persistent catalog."""
    settings = replace(warehouse.settings, dataset_id=uuid.uuid4().hex)
    return Warehouse(warehouse.spark, warehouse.folder.path, settings)


def local_path(uri: str) -> Path:
    """Convert a file URI reported by Spark to a local path."""
    return Path(unquote(urlparse(uri).path))


def header(observation_id: int = 1, **fields) -> dict:
    """Build a header record with the required fields, extended or overridden by ``fields``."""
    timestamps = {
        "observation_date": "2024-01-10T08:00:00",
        "last_updated": "2024-01-10T09:00:00",
    }
    return {
        "tracer_id": 1,
        "observation_id": observation_id,
        "observation_title": "t",
        **timestamps,
        **fields,
    }


def _sum_plan_metric(df: DataFrame, operator: str, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            return sum_subtree(
                node.executedPlan() if node_name == "AdaptiveSparkPlan" else node.plan()
            )
        node_value = (
            node.metrics().apply(metric_name).value()
            if node_name.startswith(operator)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
