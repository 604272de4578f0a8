"""Fuzz tests that check thousands of synthetic responses against a plain Python implementation of the load rules."""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, datetime

import pytest

from auditlake.schemas import ColumnDefault, Field, TableSpec
from auditlake.sources.envelopes import (
    FEEDS,
    Feed,
    validate_responses,
    extract_valid_rows,
)
from tests.support import utc_time, multiset, make_df, values

FETCHED_AT = utc_time("2024-01-05")
DEFAULTS = {
    None: None,
    ColumnDefault.TRUE: True,
    ColumnDefault.LOAD_TIME: FETCHED_AT,
    ColumnDefault.ENVIRONMENT: "production",
}
VALID_VALUES_BY_TYPE = {
    "bigint": [0, -1, 2**63 - 1, "12", "-007"],
    "string": ["", "null", "true", "12", "{}", '[1, "a"]', "😀\n\\"],
    "boolean": [True, False],
    "timestamp": [
        "2024-02-29 23:59:59",
        "1969-12-31T23:59:59.999999Z",
        "2024-03-10T02:30:00.5-05:00",
    ],
}
FUZZ_VALUES = [
    *sum(VALID_VALUES_BY_TYPE.values(), []),
    None,
    1.0,
    1e30,
    2**63,
    "1 ",
    "+1",
    "1.0",
    "2023-02-29 00:00:00",
    [],
    {"a": 1},
]
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"


def random_record(rng: random.Random, spec: TableSpec, fields: list[Field]):
    record = {
        field.name: rng.choice(VALID_VALUES_BY_TYPE[field.type])
        for field in rng.sample(fields, len(fields))
    }
    column = rng.choice(spec.columns)
    random_draw = rng.random()
    if random_draw < 0.15:
        record[column] = rng.choice(FUZZ_VALUES)
    elif random_draw < 0.20:
        record.pop(column, None)
    elif random_draw < 0.24:
        record[column[:-1] + column[-1].upper()] = record.pop(column, None)
    return record if random_draw < 0.98 else rng.choice(FUZZ_VALUES)


def random_document(rng: random.Random, feed: Feed) -> dict:
    document = {"meta": rng.choice(FUZZ_VALUES)}
    for spec in rng.sample(feed.tables, rng.randint(1, len(feed.tables))):
        fields = [
            f
            for f in spec.fields
            if (f.required and not f.default) or rng.random() < 0.4
        ]
        records = [random_record(rng, spec, fields) for _ in range(rng.randint(0, 3))]
        document[spec.name] = (
            records if rng.random() < 0.95 else rng.choice(FUZZ_VALUES)
        )
    return document


def parse_field(record: dict, field: Field):
    if field.name not in record and field.default:
        return DEFAULTS[field.default]
    match field.type, record.get(field.name):
        case _, None if not field.required:
            return None
        case ("string", str(value)) | ("boolean", bool(value)):
            return value
        case "bigint", int(value) | str(value) if (
            re.fullmatch(r"-?\d+", str(value)) and int(value) < 2**63
        ):
            return int(value)
        case "timestamp", str(value) if re.fullmatch(TIMESTAMP_PATTERN, value):
            timestamp = datetime.fromisoformat(value)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    raise ValueError(field.name)


def parse_record(record, spec: TableSpec) -> dict:
    if not isinstance(record, dict) or not set(record) <= set(spec.columns):
        raise ValueError(record)
    return {field.name: parse_field(record, field) for field in spec.fields}


def compute_expected_result(document: dict, feed: Feed) -> tuple[str | None, dict]:
    """Return (fault code, {}) for an invalid document, or (None, parsed rows by table) for a valid one."""
    arrays = {spec: document.get(spec.name) for spec in feed.tables}
    if not all(
        isinstance(a, list) or (a is None and not feed.needs_every_table)
        for a in arrays.values()
    ):
        return "shape", {}
    try:
        return None, {
            spec: [parse_record(record, spec) for record in array or []]
            for spec, array in arrays.items()
        }
    except ValueError:
        return "record", {}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_validation_and_parsing_match_reference_implementation(spark, feed):
    rng = random.Random(feed.name)
    documents = [random_document(rng, feed) for _ in range(5_000)]
    bodies = [
        json.dumps(document, ensure_ascii=rng.random() < 0.5) for document in documents
    ]
    responses = [
        {"response_id": n, "body": body, "fetched_at": FETCHED_AT}
        for n, body in enumerate(bodies)
    ]
    validated_df = validate_responses(make_df(spark, feed.responses, responses), feed)

    faults, tables = zip(
        *[compute_expected_result(document, feed) for document in documents]
    )
    assert set(faults) == {None, "shape", "record"}
    assert values(validated_df, "response_id", "fault") == multiset(*enumerate(faults))
    for spec in feed.tables:
        data_columns = [
            column for column in spec.columns if column not in feed.responses.columns
        ]
        expected = [
            (n, *[row[c] for c in data_columns])
            for n, rows in enumerate(tables)
            for row in rows.get(spec, [])
        ]
        assert values(
            extract_valid_rows(validated_df, spec, "response_id"),
            "response_id",
            *data_columns,
        ) == multiset(*expected)
