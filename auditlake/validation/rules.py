"""Validation rules for a column of JSON documents.

A rule is a SQL expression over the ``document`` column added by :func:`with_parsed_documents`. It
evaluates to a violation struct (``rule``, ``path``, ``message``), or to null if the document passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import (
    DOCUMENT,
    integer_at,
    is_object,
    parse_document,
    string_at,
    type_name,
    value_at,
)
from auditlake.functions.text import sql_string, sql_strings
from auditlake.operators.columns import with_column_evaluated_once

# Violation messages. Callers match on these strings, so they are part of the public API.
MISSING_KEY = "Missing required key: {path}"
WRONG_TYPE = "Invalid type for {path}: expected {expected}"
EMPTY_VALUES = "Missing required variables: "
OUT_OF_RANGE = "{name} must be between {low} and {high}"
NOT_ALLOWED = "{name} must be one of: {allowed}"
WRONG_SIZE = "{name} must have {low}-{high} fields"

# Maps the Spark type of a JSON value to the Python type name used in messages.
TYPE_NAMES = {
    "VOID": "NoneType",
    "BOOLEAN": "bool",
    "BIGINT": "int",
    "DECIMAL": "float",
    "DOUBLE": "float",
    "STRING": "str",
    "ARRAY": "list",
    "OBJECT": "dict",
}

# JSON values treated as empty, as serialized by Spark.
EMPTY_JSON = ("null", '""', "0", "0.0", "-0.0", "false", "[]", "{}")


def with_parsed_documents(df: DataFrame, json_column: str = "body") -> DataFrame:
    """Parse a string column once into ``document``, which is null unless the input is a JSON object."""
    return with_column_evaluated_once(df, DOCUMENT, F.expr(parse_document(json_column)))


def violation(condition: str, rule: str, path: str, message: str) -> str:
    """Build SQL that returns a constant violation struct when ``condition`` is true, otherwise null."""
    return _violation_struct_sql(condition, rule, sql_string(path), sql_string(message))


def violations_sql(rules: Sequence[str]) -> str:
    """Build SQL that collects a document's violations into an array."""
    return f"array_compact(array({', '.join(rules)}))"


def violation_count_sql(rules: Sequence[str]) -> str:
    """Build SQL that counts a document's violations."""
    return " + ".join(f"int({rule} IS NOT NULL)" for rule in rules)


def first_violation_sql(rules: Sequence[str]) -> str:
    """Build SQL that returns the violation from the first failing rule."""
    return f"coalesce({', '.join(rules)})"


def list_violations(
    documents: DataFrame, id_column: str, rules: Sequence[str]
) -> DataFrame:
    """Return one row per document and violated rule."""
    return documents.selectExpr(id_column, f"inline({violations_sql(rules)})")


def has_key(path: str) -> str:
    """Require a key to be present. Skipped if the parent is not an object, as that error is the parent's."""
    is_missing = f"{is_object(path.rpartition('.')[0])} AND {value_at(path)} IS NULL"
    return violation(is_missing, "missing", path, MISSING_KEY.format(path=path))


def has_type(path: str, expected: str) -> str:
    """Require a value, if present, to have the given :data:`TYPE_NAMES` type. Booleans pass as ``int``."""
    message = WRONG_TYPE.format(path=path, expected=expected)
    if expected == "dict":
        return violation(
            f"NOT {is_object(path)} AND {value_at(path)} IS NOT NULL",
            "type",
            path,
            message,
        )
    actual = type_name(value_at(path), TYPE_NAMES)
    mismatch = f"{actual} NOT IN ({sql_strings([expected, 'bool'] if expected == 'int' else [expected])})"
    return _violation_struct_sql(
        mismatch,
        "type",
        sql_string(path),
        f"{sql_string(message)} || ', got ' || {actual}",
    )


def in_range(path: str, low: int, high: int) -> str:
    """Require an integer between ``low`` and ``high``, inclusive."""
    message = OUT_OF_RANGE.format(name=_last_key(path), low=low, high=high)
    return violation(
        _is_not_true(f"{integer_at(path)} BETWEEN {low} AND {high}"),
        "range",
        path,
        message,
    )


def one_of(path: str, allowed: Sequence[str]) -> str:
    """Require an exact match with one of the allowed strings."""
    message = NOT_ALLOWED.format(name=_last_key(path), allowed=", ".join(allowed))
    return violation(
        _is_not_true(f"{string_at(path)} IN ({sql_strings(allowed)})"),
        "enum",
        path,
        message,
    )


def list_of_size(path: str, low: int, high: int) -> str:
    """Require a list of ``low`` to ``high`` elements, inclusive. The elements are not validated."""
    size = f"array_size({value_at(path, 'array<variant>')})"
    message = WRONG_SIZE.format(name=_last_key(path), low=low, high=high)
    return violation(
        _is_not_true(f"{size} BETWEEN {low} AND {high}"), "list_size", path, message
    )


def all_non_empty(labels: Mapping[str, str]) -> str:
    """Require a non-empty value at every path. A single violation lists all failures by path and label."""

    def empty_keys_sql(names: Sequence[str]) -> str:
        checks = [
            _is_not_true(
                f"to_json({value_at(path)}) NOT IN ({sql_strings(EMPTY_JSON)})"
            )
            for path in labels
        ]
        entries = [
            f"IF({is_empty}, {sql_string(name)}, NULL)"
            for is_empty, name in zip(checks, names)
        ]
        return f"concat_ws(', ', {', '.join(entries)})"

    paths = empty_keys_sql(list(labels))
    message = f"{sql_string(EMPTY_VALUES)} || {empty_keys_sql(list(labels.values()))}"
    return _violation_struct_sql(f"{paths} <> ''", "non_empty", paths, message)


def _violation_struct_sql(
    condition: str, rule: str, path_sql: str, message_sql: str
) -> str:
    return f"IF({condition}, struct('{rule}' AS rule, {path_sql} AS path, {message_sql} AS message), NULL)"


def _is_not_true(condition: str) -> str:
    return f"({condition}) IS NOT TRUE"


def _last_key(path: str) -> str:
    return path.rpartition(".")[2]
