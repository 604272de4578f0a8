"""Column defaults and NOT NULL constraints. Parquet tables enforce neither on a DataFrame write."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.schemas import Field, TableSpec


class NullValuesError(ValueError):
    """Raised when a write is rejected because required columns contain nulls."""


def with_defaults(df: DataFrame, spec: TableSpec, environment: str) -> DataFrame:
    """Select and cast the table's columns in schema order.

    Missing columns are filled with their default, or null if they have none. Existing nulls are preserved.
    """
    input_columns = set(df.columns)

    def column_sql(field: Field) -> str:
        if field.name in input_columns:
            return field.name
        return field.default.sql(environment) if field.default else "NULL"

    return df.selectExpr(
        *[f"CAST({column_sql(f)} AS {f.type}) AS {f.name}" for f in spec.fields]
    )


def null_counts(spec: TableSpec) -> list[Column]:
    """Build aggregates for ``total_rows`` and each required column's null count, aliased to that column."""
    null_count_exprs = [
        f"count_if({column} IS NULL) AS {column}" for column in spec.required_columns
    ]
    return [F.expr(expr) for expr in ("count(*) AS total_rows", *null_count_exprs)]


def assert_no_nulls(spec: TableSpec, counts: Mapping[str, int]) -> None:
    """Raise :class:`NullValuesError` if the :func:`null_counts` results show nulls in a required column."""
    if violations := [
        f"{column} ({counts[column]})"
        for column in spec.required_columns
        if counts[column]
    ]:
        raise NullValuesError(
            f"nulls in required columns of {spec.name}: {', '.join(violations)}"
        )


def null_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report each required column's null count, the input row count and whether the write would be accepted."""
    required_columns = spec.required_columns
    return (
        df.agg(*null_counts(spec))
        .withColumn("write_accepted", F.array_max(F.array(*required_columns)) == 0)
        .unpivot(
            ["total_rows", "write_accepted"],
            required_columns,
            "column_name",
            "null_rows",
        )
        .select("column_name", "null_rows", "total_rows", "write_accepted")
    )
