"""Parse and validate audit service responses: JSON objects that map table names to arrays of records.

A response's ``fault`` is the first of these error types that applies, or null if it is valid:

``http``
    No response was received, or its status is 400 or higher.
``parse``
    The body is not a single JSON object.
``shape``
    A table key holds neither an array nor null, or a key required by the feed is missing.
``record``
    A record is not an object, has an unknown field or a value of the wrong type, or is missing a
    required field.

Each response is validated within its own row, so validating and casting a feed needs no shuffle and
also works on streams. A body that exceeds the variant size limit is parsed record by record, with the
same rules. A single record that exceeds the limit fails the job instead of being marked invalid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions.json_values import (
    DOCUMENT,
    JSON_OPTIONS,
    is_large,
    parse_small_document,
    top_level_values,
    value_at,
)
from auditlake.operators.columns import with_column_evaluated_once
from auditlake.schemas import TableSpec
from auditlake.settings import PRODUCTION
from auditlake.sources.records import RECORDS_TYPE, has_bad_record_sql, typed_rows_sql

ERROR_TYPES = ("http", "parse", "shape", "record")


@dataclass(frozen=True)
class Feed:
    """A response type and the tables it contains, in load order."""

    name: str
    responses: TableSpec
    tables: tuple[TableSpec, ...]
    needs_every_table: bool = False


WINDOW = Feed("window", schemas.WINDOW_RESPONSES, (schemas.HEADERS, schemas.DETAILS))
SNAPSHOT = Feed(
    "summary", schemas.SUMMARY_RESPONSES, (schemas.SUMMARY,), needs_every_table=True
)
MASTER = Feed(
    "master",
    schemas.MASTER_RESPONSES,
    (schemas.PROGRAMS, schemas.SITES, schemas.TRACERS),
)
FEEDS = (WINDOW, SNAPSHOT, MASTER)


def http_ok() -> Column:
    """Return whether a response was received with a status below 400. Never null."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def is_valid_response() -> Column:
    """Return whether a response passed :func:`validate_responses`."""
    return F.col("fault").isNull()


def raw_records(responses: DataFrame, feed: Feed, *passthrough_cols: str) -> DataFrame:
    """Explode parseable responses into one row per array element, including invalid records.

    Each row has the response's ``passthrough_cols``, the ``table_name``, a zero-based ``position``,
    ``record_json`` with the original keys and numbers, and ``fields`` as a map of variants, which is
    null unless the element is an object.
    """
    is_malformed = f"IF({is_large('body')}, {top_level_values('body')} IS NULL, {parse_small_document('body')} IS NULL)"
    table_arrays = ", ".join(
        f"struct('{t.name}' AS table_name, zip_with({_table_array_sql(t, 'variant')}, {_table_array_sql(t, 'string')},"
        " (value, text) -> struct(value, text)) AS records)"
        for t in feed.tables
    )
    is_string = "schema_of_variant(record.value) = 'STRING'"
    return (
        responses.where(http_ok() & ~F.expr(is_malformed))
        .selectExpr(*passthrough_cols, f"inline(array({table_arrays}))")
        .selectExpr(
            *passthrough_cols, "table_name", "posexplode(records) AS (position, record)"
        )
        .selectExpr(
            *passthrough_cols,
            "table_name",
            "position",
            f"IF({is_string}, to_json(record.value), coalesce(record.text, 'null')) AS record_json",
            "try_cast(record.value AS map<string, variant>) AS fields",
        )
    )


def validate_responses(
    responses: DataFrame, feed: Feed, environment: str = PRODUCTION
) -> DataFrame:
    """Add each response's error type as ``fault``, and a ``<table>_rows`` column of typed rows per table."""
    result = F.col("verdict")
    row_columns = {f"{t.name}_rows": result["typed_rows"][t.name] for t in feed.tables}
    error_type = (
        F.when(~http_ok(), "http")
        .when(result.isNull(), "parse")
        .otherwise(result["fault"])
    )
    validated = with_column_evaluated_once(
        responses,
        "verdict",
        F.when(http_ok(), F.expr(_validate_body_sql(feed, environment))),
    )
    return validated.withColumns(row_columns | {"fault": error_type}).drop("verdict")


def record_count(spec: TableSpec) -> Column:
    """Return the number of records a validated response contains for a table."""
    return F.coalesce(F.array_size(f"{spec.name}_rows.environment"), F.lit(0)).cast(
        "bigint"
    )


def extract_valid_rows(
    validated: DataFrame, spec: TableSpec, *passthrough_cols: str
) -> DataFrame:
    """Return the table's rows from valid responses, followed by the response's ``passthrough_cols``.

    The service omits ``site_id`` from headers, so it is populated from the requested site.
    """
    exploded = validated.select(
        "*",
        F.explode(F.when(is_valid_response(), F.col(f"{spec.name}_rows"))).alias("row"),
    )
    response_cols = ["site_id"] if spec == schemas.HEADERS else []
    return exploded.select(
        *[c if c in response_cols else f"row.{c}" for c in spec.columns],
        *passthrough_cols,
    )


def _validate_body_sql(feed: Feed, environment: str) -> str:
    """Build SQL for a body's ``typed_rows`` by table and its ``fault``, or null if it cannot be parsed.

    The steps form a single expression. As separate columns, each would copy the body and all its
    records into a new row, where field lookups are also slower.
    """
    envelope_schema = ", ".join(f"{t.name} {RECORDS_TYPE}" for t in feed.tables)
    types_sql = f"IF({is_large('body')}, {_infer_record_types_sql(feed)}, {_infer_body_types_sql(feed)})"
    rows_sql = ", ".join(
        f"{typed_rows_sql(f'records.{t.name}', t, environment)} AS {t.name}"
        for t in feed.tables
    )
    validated_sql = _let_sql(
        "typed_rows",
        f"struct({rows_sql})",
        f"struct(typed_rows AS typed_rows, {_body_error_sql(feed)} AS fault)",
    )
    parsed_sql = _let_sql(
        "records",
        f"from_json(body, '{envelope_schema}', {JSON_OPTIONS})",
        validated_sql,
    )
    return _let_sql("types", types_sql, f"IF(types IS NULL, NULL, {parsed_sql})")


def _let_sql(name: str, value: str, result: str) -> str:
    """Build a SQL let binding: evaluate ``value`` once and bind it to ``name`` within ``result``."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _table_array_sql(spec: TableSpec, element_type: str) -> str:
    """Build SQL for the array under a table's key, or null if there is no array."""
    return f"from_json(body, '{spec.name} array<{element_type}>', {JSON_OPTIONS}).{spec.name}"


def _infer_body_types_sql(feed: Feed) -> str:
    """Build SQL for the variant type under each table's key, or null if the body cannot be parsed."""
    types_sql = ", ".join(
        f"schema_of_variant({value_at(t.name)}) AS {t.name}" for t in feed.tables
    )
    parsed_sql = parse_small_document("body")
    return f"transform(array({parsed_sql}), {DOCUMENT} -> IF({DOCUMENT} IS NULL, NULL, struct({types_sql})))[0]"


def _infer_record_types_sql(feed: Feed) -> str:
    """Like :func:`_infer_body_types_sql`, but parse one variant per record and list the distinct types."""

    def table_type_sql(spec: TableSpec) -> str:
        distinct_types = f"array_distinct(transform({_table_array_sql(spec, 'variant')}, record -> schema_of_variant(record)))"
        return f"""coalesce('ARRAY<' || array_join({distinct_types}, '') || '>', CASE
            WHEN texts['{spec.name}'] IS NULL THEN 'VOID'
            WHEN {_table_array_sql(spec, "string")} IS NULL THEN 'OTHER'
            ELSE raise_error('a record of {spec.name} is too large to read, or has a key twice') END) AS {spec.name}"""

    types_sql = ", ".join(map(table_type_sql, feed.tables))
    return f"transform(array({top_level_values('body')}), texts -> IF(texts IS NULL, NULL, struct({types_sql})))[0]"


def _body_error_sql(feed: Feed) -> str:
    """Build SQL for a parsed body's error type, from its ``types``, ``records`` and ``typed_rows``."""
    allowed_types = "ARRAY" if feed.needs_every_table else "ARRAY|VOID"
    shape_errors = [
        f"coalesce(types.{t.name}, 'VOID') NOT RLIKE '^({allowed_types})'"
        for t in feed.tables
    ]
    record_errors = [
        has_bad_record_sql(
            f"types.{t.name}", f"records.{t.name}", f"typed_rows.{t.name}", t
        )
        for t in feed.tables
    ]
    return f"CASE WHEN {' OR '.join(shape_errors)} THEN 'shape' WHEN {' OR '.join(record_errors)} THEN 'record' END"
