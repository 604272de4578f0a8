"""Tests that compare each plan's output with its reference SQL."""

from __future__ import annotations

import json

import pytest

from auditlake.plans import steps
from auditlake.plans.listing import all_plans
from auditlake.plans.statements import has_plan_sql, get_plan_sql
from auditlake.sources.envelopes import SNAPSHOT, WINDOW
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_as_sql, create_duckdb_connection, physical_plan

PLANS = all_plans()
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")
# Physical operators that indicate a cross join, a row-at-a-time Python UDF, or a limit on the result.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
)


def check(spark, plan_name: str, data_dir: str) -> None:
    result_df = PLANS[plan_name](spark, data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result_df)
    ]
    if has_plan_sql(plan_name):
        assert_same_as_sql(
            result_df, create_duckdb_connection(data_dir), get_plan_sql(plan_name)
        )
    else:
        result_df.toArrow()


@pytest.mark.parametrize(
    ("plan", "feed"),
    [(steps.summary_records, SNAPSHOT), (steps.window_records, WINDOW)],
)
def test_unnested_records_match_python_json_parser(spark, awkward_dir, plan, feed):
    expected = {}
    for response in generate_edge_case_tables()[feed.responses]:
        try:
            document = json.loads(response["body"] or "")
        except json.JSONDecodeError:
            continue
        if (response["http_status"] or 500) < 400 and isinstance(document, dict):
            for spec in feed.tables:
                if isinstance(document.get(spec.name), list):
                    for position, record in enumerate(document[spec.name]):
                        expected[response["response_id"], spec.name, position] = record

    rows = [row.asDict() for row in plan(spark, awkward_dir).collect()]
    actual = {
        (
            r["response_id"],
            r.get("table_name", feed.tables[0].name),
            r["position"],
        ): json.loads(r["record_json"])
        for r in rows
    }
    assert expected and actual == expected and len(rows) == len(expected)
