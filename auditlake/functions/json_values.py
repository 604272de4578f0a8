"""SQL expressions over untrusted JSON documents, stored as variant values.

Paths are dotted keys such as ``a.b``; the empty path refers to the root object. Keys are
case-sensitive. A missing value is SQL null, which differs from an explicit JSON ``null``.

Validating a document takes hundreds of these expressions. They are composed as SQL strings and passed
to Spark in a single call, which is much faster than building as many ``Column`` objects.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from auditlake.functions.text import sql_string, sql_strings

# Name of the column that holds the parsed document.
DOCUMENT = "document"

# Maps each variant type that JSON parsing can produce to its JSON type name.
JSON_TYPE_NAMES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Makes ``from_json`` as strict as the variant parser, and lifts its limits on value size.
JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'maxStringLen', '2147483647', 'maxNumLen', '2147483647')"""

# Text up to this size fits within the variant parser's per-string and total size limits.
LARGE_BYTES = 16 << 20

# Matches an unpaired surrogate escape followed by the rest of an object key.
_UNPAIRED_SURROGATE_KEY_PATTERN = (
    r'(?i)\\ud([89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..\\ud)[c-f]..)([^"\\]|\\.)*+"\s*:'
)


def is_large(text: str) -> str:
    """Check whether text may exceed the variant size limit."""
    return f"octet_length({text}) > {LARGE_BYTES}"


def parse_document(text: str) -> str:
    """Parse text that is exactly one JSON object; anything else yields null.

    An object too large to store as a variant raises an error instead, since it is not malformed.
    """
    parsed_sql = f"from_json('{{\"items\": [' || {text} || ']}}', 'items variant', {JSON_OPTIONS}).items"
    large_sql = f"coalesce({parsed_sql}, raise_error('a JSON document is too large to read, or has a key twice'))"
    return f"IF({is_large(text)}, IF({top_level_values(text)} IS NULL, NULL, {large_sql}), {parse_small_document(text)})"


def parse_small_document(text: str) -> str:
    """Parse like :func:`parse_document`, for text known not to exceed ``LARGE_BYTES``.

    Spark's parser stops after the first value and would accept ``{} junk``. Wrapping the text as
    the first element of a two-element array forces it to consume the entire input. The second
    element is a random sentinel, so the input cannot spoof it.

    A duplicate key in an object makes the document unparseable. So does a key that is not valid
    Unicode, because it could collide with another key once parsed, which would fail the task.
    """
    sentinel = secrets.token_hex(16)
    return f"""get(filter(
        array(try_parse_json('[' || {text} || ',"{sentinel}"]')),
        items -> try_variant_get(items, '$[0]', 'struct<>') IS NOT NULL
             AND try_variant_get(items, '$[1]', 'string') = '{sentinel}'
             AND NOT {_has_unpaired_surrogate_key(text)}), 0)"""


def top_level_values(text: str) -> str:
    """Parse text of any size into a string map of its top-level fields. Null unless it is exactly one JSON object."""
    wrapped_sql = f"""'[' || {text} || ',{{"end": "' || md5({text}) || '"}}]'"""
    return f"""get(get(filter(
        array(from_json({wrapped_sql}, 'array<map<string, string>>', {JSON_OPTIONS})),
        items -> get(items, 1)['end'] = md5({text}) AND NOT {_has_unpaired_surrogate_key(text)}), 0), 0)"""


def _has_unpaired_surrogate_key(text: str) -> str:
    return rf"((contains({text}, r'\ud') OR contains({text}, r'\uD')) AND {text} RLIKE r'{_UNPAIRED_SURROGATE_KEY_PATTERN}')"


def value_at(path: str, data_type: str = "variant") -> str:
    """Extract the value at a path, or null if it is missing or cannot be cast to ``data_type``."""
    return f"try_variant_get({DOCUMENT}, {sql_string(f'$[0].{path}' if path else '$[0]')}, '{data_type}')"


def is_object(path: str) -> str:
    """Check whether the value at a path is a JSON object."""
    return f"{value_at(path, 'struct<>')} IS NOT NULL"


def string_at(path: str) -> str:
    """Extract the value at a path if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({value_at(path)}) = 'STRING', {value_at(path, 'string')}, NULL)"


def integer_at(path: str) -> str:
    """Extract the value at a path if it is a JSON integer or boolean (as 1 or 0), otherwise null."""
    is_integer = f"schema_of_variant({value_at(path)}) IN ('BIGINT', 'BOOLEAN')"
    return f"IF({is_integer}, {value_at(path, 'bigint')}, NULL)"


def type_name(value: str, type_names: Mapping[str, str] = JSON_TYPE_NAMES) -> str:
    """Look up a variant's type in ``type_names``. A missing value yields null."""
    # A three-letter prefix identifies the type and drops details such as a decimal's precision.
    lookup = sql_strings(
        text
        for variant_type, name in type_names.items()
        for text in (variant_type[:3], name)
    )
    return f"try_element_at(map({lookup}), substring(schema_of_variant({value}), 1, 3))"
