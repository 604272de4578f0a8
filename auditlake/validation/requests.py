"""Validation of the requests that trigger a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditlake.functions.json_values import value_at
from auditlake.sources.envelopes import SNAPSHOT, WINDOW
from auditlake.validation import rules

AUTH_HEADERS = "auth_headers"

# Required keys for a window request, in validation order.
WINDOW_KEYS = (AUTH_HEADERS, "site_ids", "from_date", "thru_date")

# Rejection messages. Callers match on these strings, so they are part of the public API.
MISSING_DATA = "Missing request data"
MISSING_FIELD = "Missing required field: "
MISSING_AUTH_HEADERS = "Missing required authentication headers"


def request_rule() -> str:
    """Build a rule that returns a parsed request's first violation. Null-valued keys count as present."""

    def require_key(key: str, message: str) -> str:
        return rules.violation(f"{value_at(key)} IS NULL", "required", key, message)

    body_rule = rules.violation(
        f"coalesce(to_json({value_at('')}), '{{}}') = '{{}}'",
        "required",
        "",
        MISSING_DATA,
    )
    window_rule = rules.first_violation_sql(
        [body_rule, *[require_key(k, MISSING_FIELD + k) for k in WINDOW_KEYS]]
    )
    snapshot_rule = require_key(AUTH_HEADERS, MISSING_AUTH_HEADERS)
    return f"CASE feed WHEN '{WINDOW.name}' THEN {window_rule} WHEN '{SNAPSHOT.name}' THEN {snapshot_rule} END"


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return one violation per request that is malformed or missing a key required by its feed."""
    return rules.list_violations(
        rules.with_parsed_documents(requests), "request_id", [request_rule()]
    )
