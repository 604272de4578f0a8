"""Strict casting and validation of JSON records against a table schema.

``from_json`` reads each record as a map of strings. That is fast and preserves the original keys, but
cannot distinguish ``"true"`` from ``true``, so value types are read from the variant type of the
whole array. The rules are SQL expressions generated from the schema and run inside the JVM.
"""

from __future__ import annotations

from auditlake.functions.text import sql_strings
from auditlake.schemas import Field, TableSpec

RECORDS_TYPE = "array<map<string, string>>"

# The JSON value types accepted for each column type, by variant type name.
_ALLOWED_VARIANT_TYPES = {
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "bigint": ("BIGINT", "STRING"),
    "timestamp": ("STRING",),
}

# Required integer and timestamp formats. Spark's casts alone would also accept " 1" or "2024".
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_FORMAT_PATTERNS = {
    "bigint": r"-?\d+",
    "timestamp": rf"(?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{{1,6}})?{_TIMEZONE_PATTERN}?",
}


def typed_rows_sql(records: str, spec: TableSpec, environment: str) -> str:
    """Build SQL that casts a :data:`RECORDS_TYPE` array to table rows. Malformed values become null.

    A missing field gets its default, with the response's ``fetched_at`` as the load time. An
    explicit null stays null.
    """

    def column_sql(field: Field) -> str:
        value = _try_cast_sql(f"record['{field.name}']", field.type)
        if not field.default:
            return value
        return f"IF(map_contains_key(record, '{field.name}'), {value}, {field.default.sql(environment, 'fetched_at')})"

    struct_fields = ", ".join(
        f"{column_sql(field)} AS {field.name}" for field in spec.fields
    )
    return f"transform({records}, record -> struct({struct_fields}))"


def has_bad_record_sql(
    array_type: str, records: str, typed_rows: str, spec: TableSpec
) -> str:
    """Build SQL for whether any record would fail :func:`field_errors_sql`, without checking each value.

    ``array_type`` is the array's ``schema_of_variant``, with element types merged or concatenated.
    It reveals non-object elements and type mismatches, but may merge keys that differ only in case.
    The remaining errors are found by comparing ``records`` with the schema and with ``typed_rows``.
    """

    def field_type_pattern(field: Field) -> str:
        # Quoted and unquoted integers in the same array merge to VARIANT.
        mixed_types = ["VARIANT"] if len(_ALLOWED_VARIANT_TYPES[field.type]) > 1 else []
        return f"{field.name}: ({'|'.join(['VOID', *_ALLOWED_VARIANT_TYPES[field.type], *mixed_types])})"

    schema_pattern = f"(VOID|ARRAY<(VOID|OBJECT<(({'|'.join(map(field_type_pattern, spec.fields))})(, )?)*>)*+>)"
    keys = f"flatten(transform({records}, record -> map_keys(record)))"
    null_checks = [
        f"typed.{f.name} IS NULL"
        + ("" if f.required else f" AND record['{f.name}'] IS NOT NULL")
        for f in spec.fields
        if f.required or f.type in _FORMAT_PATTERNS
    ]
    is_invalid = f"(record, typed) -> {' OR '.join(['record IS NULL', *null_checks])}"
    return rf"""{array_type} NOT RLIKE r'\A{schema_pattern}\z'
                OR array_contains(zip_with({records}, {typed_rows}, {is_invalid}), true)
                OR array_size(array_except({keys}, array({sql_strings(spec.columns)}))) > 0"""


def field_errors_sql(fields: str, spec: TableSpec) -> str:
    """Build SQL listing a record's ``(field, fault)`` errors. ``fields`` is a variant map, or null for a non-object."""

    def type_mismatch_sql(column_type: str) -> str:
        return f"""item.key IN ({sql_strings(f.name for f in spec.fields if f.type == column_type)})
                   AND (schema_of_variant(item.value) NOT IN ({sql_strings(_ALLOWED_VARIANT_TYPES[column_type])})
                        OR {_try_cast_sql("string(item.value)", column_type)} IS NULL)"""

    error_type = f"""CASE
        WHEN item.key NOT IN ({sql_strings(spec.columns)}) THEN 'unknown_field'
        WHEN is_variant_null(item.value)
            THEN IF(item.key IN ({sql_strings(spec.required_columns)}), 'missing_value', NULL)
        WHEN {" OR ".join(map(type_mismatch_sql, dict.fromkeys(f.type for f in spec.fields)))} THEN 'bad_value'
    END"""
    required_keys = sql_strings(
        f.name for f in spec.fields if f.required and not f.default
    )
    return f"""IF({fields} IS NULL, array(struct('' AS field, 'not_object' AS fault)), concat(
        filter(transform(map_entries({fields}), item -> struct(item.key AS field, {error_type} AS fault)),
               found -> found.fault IS NOT NULL),
        transform(array_except(CAST(array({required_keys}) AS array<string>), map_keys({fields})),
                  name -> struct(name AS field, 'missing_value' AS fault))))"""


def _try_cast_sql(expr: str, column_type: str) -> str:
    if column_type == "timestamp":
        # Treat timestamps without an offset as UTC, regardless of the session time zone.
        expr = rf"IF(substring({expr}, -6) RLIKE r'{_TIMEZONE_PATTERN}\z', {expr}, {expr} || 'Z')"
    if column_type in _FORMAT_PATTERNS:
        expr = rf"regexp_extract({expr}, r'\A{_FORMAT_PATTERNS[column_type]}\z', 0)"
    return f"try_cast({expr} AS {column_type})"
