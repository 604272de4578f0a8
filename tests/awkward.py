"""Small edge-case tables with frequent ties, duplicates, nulls, boundary timestamps and malformed JSON.

All data is synthetic, including the credentials and the corrupted bodies. Values have low
cardinality, so rows collide far more often than in real data.
"""

from __future__ import annotations

import copy
import json
import random
from datetime import timedelta

from auditlake import schemas
from auditlake.schemas import TableSpec
from tests.support import utc_time

TEXTS = [None, "", " ", "icu", " ICU ", "Icu\t", "É", "é", "～", "😀", 'a "b"\n\\c']
ENVIRONMENTS = ["production"] * 9 + ["testing", "development", "Production"]
# Each timestamp is exactly on, or one microsecond away from, a time boundary used by a job.
BOUNDARY_TIMESTAMPS = [
    utc_time(text) + timedelta(microseconds=offset_micros)
    for text in (
        "1969-12-31",
        "2023-11-01",
        "2023-12-15 06:00",
        "2023-12-31 12:00",
        "2024-01-01",
        "2024-01-08",
        "2024-01-15 18:00",
        "2024-01-16",
        "2024-01-23 12:00",
        "2024-01-23 13:00",
        "2024-01-30 12:00",
        "2024-03-10 10:00",
    )
    for offset_micros in (-1, 0, 0, 1)
]
MALFORMED_VALUES = [
    None,
    1.5,
    12.0,
    True,
    "",
    "x",
    " 1",
    "1\n",
    [1],
    {"a": 1},
    2**63,
    "2023-02-30T00:00:00Z",
]

VALID_SETTINGS = {
    "gcp": {
        "project_id": "audit-test",
        "dataset_id": "audits",
        "location": "here",
        "batch_size": 10,
        "timeout_seconds": 10,
        "bigquery": {
            "dataset_retention_days": 10,
            "partition_expiration_days": 30,
            "default_clustering_fields": ["site_id"],
            "environment": "testing",
        },
    },
    "audit_api": {
        "cloud_functions": {
            "auth_function_url": "a",
            "summary_function_url": "s",
            "details_function_url": "d",
        }
    },
}
ABSENT = object()


def settings_with(overrides: dict) -> dict:
    """Return a copy of the valid settings with overrides applied by dotted path. ``ABSENT`` removes a key."""
    settings = copy.deepcopy(VALID_SETTINGS)
    for path, value in sorted(overrides.items(), key=lambda item: -len(item[0])):
        *parent_keys, key = path.split(".")
        section = settings
        for parent_key in parent_keys:
            section = section[parent_key]
        section[key] = value
        if value is ABSENT:
            del section[key]
    return settings


def generate_edge_case_tables(seed: int = 7) -> dict[TableSpec, list[dict]]:
    generator = _RowGenerator(random.Random(seed))
    stored = {
        schemas.PROGRAMS: (generator.program, 12),
        schemas.SITES: (generator.site, 50),
        schemas.TRACERS: (generator.tracer, 70),
        schemas.SUMMARY: (generator.enrolment, 40),
        schemas.HEADERS: (generator.header, 400),
        schemas.DETAILS: (generator.answer, 2000),
    }
    raw = {
        schemas.LOAD_REQUESTS: (generator.request, 60),
        schemas.WINDOW_RESPONSES: (generator.window_response, 160),
        schemas.SUMMARY_RESPONSES: (generator.summary_response, 30),
        schemas.MASTER_RESPONSES: (generator.master_response, 60),
        schemas.CONFIG_DOCUMENTS: (generator.submission, 160),
    }
    tables = {
        spec: generator.with_copies([make_row() for _ in range(n)])
        for spec, (make_row, n) in stored.items()
    }
    return tables | {
        spec: [make_row(row_id) for row_id in range(n)]
        for spec, (make_row, n) in raw.items()
    }


class _RowGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng

    def pick(self, *options):
        return self.rng.choice(options)

    def number(self, max_value: int, nullable: bool = False) -> int | None:
        """Return a random integer from 1 to ``max_value``, skewed so that about a third of the values are 1."""
        if nullable and self.rng.random() < 0.08:
            return None
        return 1 if self.rng.random() < 0.3 else self.rng.randint(1, max_value)

    def observation_id(self) -> int:
        """Return a random, possibly negative id from one of several id blocks."""
        base_id = self.pick(*[self.rng.randint(1, 150)] * 9, 1)
        return base_id + (base_id % 3 - 1) * 2**24

    def time(self):
        """Return a boundary timestamp, or a timestamp aligned to 30 minutes on one of a few days."""
        half_hours = self.rng.randint(0, 8) * 48 * 7 + self.rng.randint(44, 54)
        return self.pick(
            self.pick(*BOUNDARY_TIMESTAMPS),
            utc_time("2023-11-26") + half_hours * timedelta(minutes=30),
        )

    def call_time(self):
        offset = self.pick(-1, 0, 60_000_000, 900_000_000, 900_000_001)
        return utc_time(
            self.pick("2024-01-07 23:50", "2024-01-08", "2024-01-20")
        ) + timedelta(microseconds=offset)

    def with_copies(self, rows: list) -> list:
        return rows + self.rng.sample(rows, len(rows) // 5)

    def versioned(self) -> dict:
        return {
            "created_at": self.time(),
            "last_updated": self.pick(*BOUNDARY_TIMESTAMPS[5::8]),
            "environment": self.pick(*ENVIRONMENTS),
        }

    def program(self) -> dict:
        return {
            "program_id": self.number(5),
            "program_name": self.pick("Lab", "Lab", "lab "),
            "is_active": self.pick(True, False),
            **self.versioned(),
        }

    def site(self) -> dict:
        return {
            "hco_id": self.rng.randint(1, 9),
            "site_id": self.number(14),
            "site_name": self.pick(
                "", " ", "North", " north", "É", "é", *"abcdefghijkl"
            ),
            "zip": self.pick(None, "", "01234", " 01234-5678", "0123"),
            "state": self.pick(*TEXTS),
            "address": self.pick(*TEXTS),
            "organization_type": self.pick(None, "Clinic"),
            "accreditation_status": self.pick(
                None, "Accredited", "Accredited", "accredited ", "Denied"
            ),
            **self.versioned(),
        }

    def tracer(self) -> dict:
        return {
            "site_id": self.number(7),
            "program_id": self.number(6),
            "tracer_id": self.number(5),
            "category_name": self.pick("Fire", "fire", "Falls"),
            "tracer_name": self.pick(*TEXTS[1:]),
            "tracer_status": self.pick("Published", "Published", "Published ", "Draft"),
            "tracer_type": "System",
            "is_locked_system_tracer": self.pick(True, False),
            "updated_by_fullname": "A",
            "updated_by_email": "a@example.org",
            **self.versioned(),
        }

    def enrolment(self) -> dict:
        return {
            "site_id": self.number(8, nullable=True),
            "program_id": self.number(4, nullable=True),
            "program_name": self.pick(*TEXTS),
            "has_active_license": self.pick(True, True, False, None),
            "observations_found": self.pick(None, 0, 3, 50),
            "updated_from": self.pick(None, self.time()),
            "updated_thru": self.pick(None, self.time()),
            "environment": self.pick(*ENVIRONMENTS),
        }

    def header(self) -> dict:
        observed_at = self.time()
        return {
            "tracer_id": self.number(3),
            "observation_id": self.observation_id(),
            "observation_title": self.pick("t", "t", "t", "～", "😀"),
            "observation_note": self.pick(None, None, *TEXTS),
            "department": self.pick(*TEXTS),
            "department_level_2": self.pick(None, "Ward", "(none)"),
            "department_level_3": self.pick(None, "Bay"),
            "observation_date": observed_at,
            "last_updated": self.pick(
                observed_at + timedelta(days=7),
                self.time(),
                *BOUNDARY_TIMESTAMPS[29:31],
            ),
            "updated_by_email": self.pick(
                None, " ", "a@example.org", " A@Example.org", "b@example.org"
            ),
            "environment": self.pick(*ENVIRONMENTS),
            "site_id": self.number(8, nullable=True),
        }

    def answer(self) -> dict:
        return {
            "observation_id": self.pick(*[self.observation_id()] * 18, None, 999),
            "question_id": self.number(9, nullable=True),
            "additional_information": self.pick(
                None, "", "Seal broken. Ref 12", "all fine"
            ),
            "multiple_choices": self.pick(None, None, "", ",", "a, B,a", "b,,É ", "é"),
            "numerator": self.pick(None, -1, 0, 1, 1, 2, 2, 2, 5),
            "denominator": self.pick(None, -1, 0, 1, 2, 2, 2, 2, 5),
            "is_not_applicable": self.pick(None, False, False, False, True),
            "question_response": self.pick(None, "", "～", "😀"),
            "environment": self.pick(*ENVIRONMENTS),
        }

    def record(self, spec: TableSpec, row: dict):
        """Convert a row to an API response record, occasionally a malformed one."""
        record = {}
        for field in spec.fields:
            value = row.get(field.name)
            if (field.default or value is None) and self.rng.random() < 0.5:
                continue
            if field.type == "timestamp" and value:
                naive_utc = value.replace(tzinfo=None)
                iso_with_offset = (
                    naive_utc - timedelta(hours=5)
                ).isoformat() + "-05:00"
                value = self.pick(
                    naive_utc.isoformat(" "),
                    naive_utc.isoformat() + "Z",
                    iso_with_offset,
                )
            elif field.type == "bigint" and value is not None:
                value = self.pick(value, value, str(value))
            record[field.name] = value
        if spec == schemas.HEADERS:
            record.pop("site_id", None)
        if self.rng.random() > 0.06:
            return record
        field = self.pick(*[field for field in spec.fields if field.type != "string"])
        incomplete = {
            name: value for name, value in record.items() if name != field.name
        }
        malformed = record | {field.name: self.pick(*MALFORMED_VALUES)}
        return self.pick(
            None,
            [record],
            incomplete,
            malformed,
            malformed,
            malformed | {field.name.upper(): 1},
        )

    def text(self, payload: dict) -> str | None:
        body = json.dumps(
            payload, indent=self.pick(None, 1), ensure_ascii=self.pick(True, False)
        )
        invalid_bodies = (
            None,
            "",
            "null",
            "{}",
            "<html>",
            body[:-1],
            body + "x",
            body + "]",
            f"[{body}]",
        )
        return (
            body
            if self.rng.random() < 0.9
            else self.pick(*invalid_bodies, body[:-1] + ",}")
        )

    def response(self, response_id: int, factories: dict) -> dict:
        payload = {"meta": {"page": 1}}
        for spec, make_row in factories.items():
            records = [
                self.record(spec, make_row()) for _ in range(self.rng.randint(0, 5))
            ]
            if self.rng.random() < 0.95:
                payload[spec.name] = self.pick(
                    *[self.with_copies(records)] * 30, None, {}, "[]"
                )
        return {
            "response_id": response_id,
            "fetched_at": self.call_time(),
            "http_status": self.pick(*[200] * 12, 399, 400, None),
            "body": self.text(payload),
        }

    def day_text(self) -> str:
        day = utc_time("2023-12-28") + timedelta(days=self.rng.randint(0, 36))
        return self.pick(
            *[f"{day:%Y-%m-%d}"] * 2,
            f"{day:%m/%d/%Y}",
            "2024-02-30",
            "2024-1-5",
            " 2024-01-05",
        )

    def window_response(self, response_id: int) -> dict:
        response = self.response(
            response_id, {schemas.HEADERS: self.header, schemas.DETAILS: self.answer}
        )
        return response | {
            "request_id": self.number(65),
            "site_id": self.number(8),
            "from_date": self.day_text(),
            "thru_date": self.day_text(),
            "http_status": self.pick(200, 200, 200, 399, 400, None),
        }

    def summary_response(self, response_id: int) -> dict:
        snapshot = {"snapshot_id": response_id // 2 * 30_000, "hco_id": response_id % 2}
        return self.response(response_id, {schemas.SUMMARY: self.enrolment}) | snapshot

    def master_response(self, response_id: int) -> dict:
        factories = {
            schemas.PROGRAMS: self.program,
            schemas.SITES: self.site,
            schemas.TRACERS: self.tracer,
        }
        return self.response(response_id, factories)

    def request(self, request_id: int) -> dict:
        params = {
            "auth_headers": self.pick({"Authorization": "Bearer made-up"}, None),
            "site_ids": self.pick(
                "1", "1, 2,01,x,", " 3 ,\t4,-5,٦", "9" * 19, "", None, 1
            ),
            "from_date": self.pick(self.day_text(), self.day_text(), None),
            "thru_date": self.day_text(),
        }
        payload = {
            self.pick(*[key] * 12, key.upper()): value for key, value in params.items()
        }
        return {
            "request_id": request_id,
            "feed": self.pick("window", "window", "window", "summary", "Window"),
            "received_at": self.call_time(),
            "body": self.text(payload),
        }

    def submission(self, config_id: int) -> dict:
        paths = (
            "gcp",
            "gcp.project_id",
            "gcp.dataset_id",
            "gcp.bigquery",
            "gcp.bigquery.environment",
            "gcp.bigquery.default_clustering_fields",
            *["gcp.bigquery.partition_expiration_days"] * 3,
            "audit_api.cloud_functions",
        )
        edge_values = (
            ABSENT,
            None,
            "",
            " ",
            "0",
            "30",
            0,
            0.0,
            1,
            30.0,
            1e30,
            365,
            366,
            2**40,
            True,
            False,
            [],
            {},
        )
        overrides = {
            self.pick(*paths): self.pick(
                *edge_values, [None], [1] * 5, "production", "Production"
            )
            for _ in range(self.pick(0, 1, 1, 2))
        }
        return {
            "config_id": config_id,
            "hco_id": self.number(12),
            "target": self.pick("prod", "dev"),
            "submitted_at": self.call_time(),
            "body": self.text(settings_with(overrides)),
        }
