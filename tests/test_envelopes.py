"""Tests for response and value validation. The malformed bodies are synthetic."""

from __future__ import annotations

import json
from itertools import product

import pytest

from auditlake import DataFolder
from auditlake.functions import json_values
from auditlake.loads.quarantine import find_bad_records
from auditlake.schemas import DETAILS, HEADERS, PROGRAMS, SUMMARY
from auditlake.sources.envelopes import (
    MASTER,
    SNAPSHOT,
    WINDOW,
    is_valid_response,
    validate_responses,
    extract_valid_rows,
)
from auditlake.validation.rules import with_parsed_documents
from tests.support import utc_time, multiset, make_df, header, physical_plan, values


def validate_bodies(spark, feed, bodies, **columns):
    rows = [
        {"response_id": n, "body": body, **columns} for n, body in enumerate(bodies)
    ]
    return validate_responses(make_df(spark, feed.responses, rows), feed)


def faults(spark, feed, bodies):
    return [
        fault
        for _, fault in sorted(
            values(validate_bodies(spark, feed, bodies), "response_id", "fault")
        )
    ]


def parse_summary_values(spark, column, literals):
    """Map each JSON literal to its parsed value in a summary column, or to ``"bad"`` if it is rejected."""
    bodies = [
        f'{{"observation_summary": [{{"{column}": {literal}}}]}}'
        for literal in literals
    ]
    valid_df = extract_valid_rows(
        validate_bodies(spark, SNAPSHOT, bodies), SUMMARY, "response_id"
    )
    parsed_by_id = dict(values(valid_df, "response_id", column).keys())
    return {literal: parsed_by_id.get(n, "bad") for n, literal in enumerate(literals)}


def test_http_error_skips_body_validation(spark):
    rows = [{"http_status": status, "body": "<html>"} for status in (None, 400, 399)]
    actual = values(
        validate_responses(make_df(spark, WINDOW.responses, rows), WINDOW),
        "http_status",
        "fault",
    )
    assert actual == multiset((None, "http"), (400, "http"), (399, "parse"))


def test_a_body_must_be_exactly_one_json_object(spark):
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    invalid_bodies += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        "{} // note",
        '{},"end of document"] <html>',
    ]
    assert faults(spark, WINDOW, invalid_bodies) == ["parse"] * len(invalid_bodies)
    assert faults(spark, WINDOW, ["{}", " \n{\n}\r\n\t", '{"other": 5}']) == [None] * 3


def test_only_the_summary_feed_needs_its_table_key(spark):
    table_values = ["[]", "null", "{}", '"[]"', "0"]
    window_bodies = ["{}"] + [
        f'{{"observation_details": {value}}}' for value in table_values
    ]
    summary_bodies = [body.replace("details", "summary") for body in window_bodies]
    assert faults(spark, WINDOW, window_bodies) == [
        None,
        None,
        None,
        "shape",
        "shape",
        "shape",
    ]
    assert faults(spark, SNAPSHOT, summary_bodies) == [
        "shape",
        None,
        "shape",
        "shape",
        "shape",
        "shape",
    ]


def test_shape_error_takes_precedence_over_record_error_in_earlier_table(spark):
    assert faults(spark, WINDOW, [{HEADERS.name: [1], DETAILS.name: 1}]) == ["shape"]


def test_integers_may_be_quoted_but_never_rounded(spark):
    valid = {"12": 12, '"12"': 12, '"-007"': -7, "null": None, str(-(2**63)): -(2**63)}
    invalid = [
        "1.5",
        "12.0",
        "1e2",
        "true",
        '""',
        '"x"',
        '"+1"',
        '" 1"',
        '"1\\n"',
        "[1]",
        str(2**63),
    ]
    assert parse_summary_values(
        spark, "site_id", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid, "bad")


def test_timestamps_default_to_utc_without_explicit_offset(spark):
    valid = {
        '"2024-03-10 02:30:00"': utc_time("2024-03-10 02:30"),
        '"2024-02-29T23:59:59.000001Z"': utc_time("2024-02-29 23:59:59.000001"),
        '"2024-01-01T19:00:00.5-05:00"': utc_time("2024-01-02 00:00:00.5"),
    }
    invalid = [
        '"2023-02-29T00:00:00"',
        '"2024-01-01T24:00:00"',
        '"2024-01-01"',
        '"now"',
        "1704067200",
    ]
    assert parse_summary_values(
        spark, "updated_from", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid, "bad")


def test_strings_and_booleans_are_not_coerced(spark):
    assert parse_summary_values(
        spark, "site_name", ['" \\u00e9\\n"', '""', '"null"', "1", "{}"]
    ) == {
        '" \\u00e9\\n"': " é\n",
        '""': "",
        '"null"': "null",
        "1": "bad",
        "{}": "bad",
    }
    assert parse_summary_values(spark, "has_active_license", ["false", "0"]) == {
        "false": False,
        "0": "bad",
    }


def test_default_applies_to_missing_field_but_not_explicit_null(spark):
    program = {"program_id": 1, "program_name": "Lab"}
    bodies = [{"programs": [program]}, {"programs": [program | {"is_active": None}]}]
    rows = [
        {"response_id": n, "body": body, "fetched_at": "2024-01-05"}
        for n, body in enumerate(bodies)
    ]
    valid_df = extract_valid_rows(
        validate_responses(make_df(spark, MASTER.responses, rows), MASTER, "testing"),
        PROGRAMS,
    )
    assert values(valid_df) == multiset(
        (
            1,
            "Lab",
            None,
            True,
            utc_time("2024-01-05"),
            utc_time("2024-01-05"),
            "testing",
        )
    )


def test_array_is_invalid_iff_any_record_is_invalid(spark):
    literals = [
        "null",
        "1",
        '"1"',
        "12.0",
        "1e2",
        "true",
        '"true"',
        '"x"',
        "[]",
        "{}",
        '"2024-01-01 00:00:00"',
    ]
    columns = (
        "site_id",
        "site_name",
        "has_active_license",
        "updated_from",
        "environment",
        "Site_id",
    )
    groups = [
        [f'{{"{column}": {literal}}}' for literal in literals]
        + ["{}", "null", "1", "[]"]
        for column in columns
    ]
    records = list(dict.fromkeys(record for group in groups for record in group))
    pairs = [pair for group in groups for pair in product(group, group)]

    def make_body(*elements):
        return f'{{"observation_summary": [{", ".join(elements)}]}}'

    fault_by_record = dict(
        zip(records, faults(spark, SNAPSHOT, map(make_body, records)))
    )
    assert faults(spark, SNAPSHOT, [make_body(*pair) for pair in pairs]) == [
        fault_by_record[a] or fault_by_record[b] for a, b in pairs
    ]
    bad_records_df = find_bad_records(
        make_df(spark, SNAPSHOT.responses, [{"body": make_body(*records)}]), SNAPSHOT
    )
    assert {records[position] for position in values(bad_records_df, "position")} == {
        r for r in records if fault_by_record[r]
    }


def test_wrong_case_key_is_rejected_even_if_another_record_has_correct_case(spark):
    keys = ["site_id", "Site_id", "site_iD", "ſite_id"]
    bodies = [
        {SUMMARY.name: [{first: 1}, {second: 1}]}
        for first, second in product(keys, keys)
    ]
    assert faults(spark, SNAPSHOT, bodies) == [None] + ["record"] * (len(bodies) - 1)


def test_unusual_keys_do_not_fail_the_job(spark):
    unusual_records = [
        {"": 1},
        {"～": 1, "😀": 2},
        {"site_id: BIGINT, site_name": "x"},
        {"\ud800": 1, "\ud801": 2},
    ]
    bodies = [
        {SUMMARY.name: [record]}
        for record in [*unusual_records, {"site_name": "😀" * 100_000}]
    ]
    assert faults(spark, SNAPSHOT, bodies) == [
        "record",
        "record",
        "record",
        "parse",
        None,
    ]


def test_unknown_top_level_keys_are_ignored(spark):
    metadata = {DETAILS.name: [{"unknown": 1}], "types": 1, "Observation_Details": 2}
    responses = validate_bodies(
        spark,
        WINDOW,
        [
            {
                "meta": metadata,
                DETAILS.name: [{"question_id": 5}],
                "OBSERVATION_DETAILS": 1,
            }
        ],
    )
    assert values(extract_valid_rows(responses, DETAILS), "question_id") == multiset(5)


def test_headers_always_use_requested_site_id(spark):
    responses = validate_bodies(
        spark, WINDOW, [{HEADERS.name: [header(1), header(2, site_id=99)]}], site_id=7
    )
    assert values(extract_valid_rows(responses, HEADERS), "site_id") == multiset(7, 7)


def test_large_body_is_fully_parsed(spark):
    note = "é" * 3_000_000
    body = {
        HEADERS.name: [header(observation_note=note)],
        DETAILS.name: [{"question_id": 1}] * 200_000,
    }
    responses = validate_bodies(spark, WINDOW, [body])
    assert values(
        extract_valid_rows(responses, HEADERS), "observation_note"
    ) == multiset(note)
    assert extract_valid_rows(responses, DETAILS).count() == 200_000


def test_bodies_exceeding_variant_limits_are_fully_parsed(spark):
    long_comment = """'{"observation_details": [{"additional_information": "' || repeat('x', id) || '"}]}'"""
    record = """'{"question_response": "' || repeat('y', 7000) || '"},'"""
    many_records = (
        f"""'{{"observation_details": [' || repeat({record}, id) || '{{}}]}}'"""
    )
    for body, size, expected in [
        (long_comment, 21_000_000, (1, 21_000_000, None)),
        (many_records, 20_000, (20_001, None, 140_000_000)),
    ]:
        responses = validate_responses(
            spark.range(size, size + 1, 1, 1).selectExpr(
                "200 AS http_status", f"{body} AS body"
            ),
            WINDOW,
        )
        agg_exprs = [
            "count(*)",
            "sum(length(additional_information))",
            "sum(length(question_response))",
        ]
        assert values(
            extract_valid_rows(responses, DETAILS).selectExpr(*agg_exprs)
        ) == multiset(expected)


@pytest.mark.parametrize("feed", [WINDOW, SNAPSHOT, MASTER], ids=lambda feed: feed.name)
def test_per_record_validation_matches_whole_body_validation(
    spark, awkward_dir, monkeypatch, feed
):
    def run_validation():
        responses = DataFolder(spark, awkward_dir).read(feed.responses)
        results_df = (
            validate_responses(responses, feed)
            .drop("body")
            .selectExpr("IF(fault IS NULL, to_json(struct(*)), response_id || fault)")
        )
        return values(results_df), values(
            find_bad_records(responses, feed).selectExpr("to_json(struct(*))")
        )

    whole_body_results = run_validation()
    monkeypatch.setattr(json_values, "LARGE_BYTES", -1)
    assert run_validation() == whole_body_results
    test_a_body_must_be_exactly_one_json_object(spark)
    test_only_the_summary_feed_needs_its_table_key(spark)


def test_parses_document_with_very_long_string(spark):
    bodies = spark.range(2).selectExpr(
        """'{"a": "' || repeat('x', 21000000 + id) || '"}' || repeat('!', id) AS body"""
    )
    lengths = with_parsed_documents(bodies).selectExpr(
        f"length({json_values.string_at('a')})"
    )
    assert values(lengths) == multiset((21_000_000,), (None,))


def test_quarantine_preserves_key_order_and_rejected_literals(spark):
    records = ['{"question_id":7,"numerator":3.0}', '"{}"', "1.5"]
    body = f'{{"observation_details": [{", ".join(records)}]}}'
    assert values(
        find_bad_records(make_df(spark, WINDOW.responses, [{"body": body}]), WINDOW),
        "record_json",
    ) == multiset(*records)


def test_plan_parses_body_once_without_shuffle(spark, sample_dir):
    responses = spark.read.parquet(f"{sample_dir}/window_responses.parquet")
    plan = physical_plan(
        extract_valid_rows(
            validate_responses(responses, WINDOW).where(is_valid_response()), HEADERS
        )
    )
    assert (
        plan.count("parseJson")
        == plan.count("from_json(StructField(observation_headers,ArrayType(MapType")
        == 1
    )
    assert "Exchange" not in plan


def test_records_are_parsed_cast_and_validated_in_one_plan_node(spark, sample_dir):
    responses = spark.read.parquet(f"{sample_dir}/window_responses.parquet")
    plan_nodes = physical_plan(validate_responses(responses, WINDOW)).splitlines()
    assert (
        sum(
            any(
                func_name in node
                for func_name in ("parseJson", "from_json", "zip_with")
            )
            for node in plan_nodes
        )
        == 1
    )


def test_end_of_small_body_is_detected_without_hashing(spark, sample_dir):
    responses = spark.read.parquet(f"{sample_dir}/window_responses.parquet")
    assert "md5" not in physical_plan(
        responses.selectExpr(f"{json_values.parse_small_document('body')} AS parsed")
    )


def test_validation_preserves_duplicate_empty_and_null_id_responses(spark):
    duplicate = {
        "response_id": 1,
        "body": {DETAILS.name: [{}, {}, {"observation_id": None, "question_id": "5"}]},
    }
    rows = [
        duplicate,
        duplicate,
        {"response_id": None, "body": None},
        {"response_id": 2, "body": {DETAILS.name: []}},
    ]
    responses = validate_responses(make_df(spark, WINDOW.responses, rows), WINDOW)
    assert responses.columns == [
        *WINDOW.responses.columns,
        f"{HEADERS.name}_rows",
        f"{DETAILS.name}_rows",
        "fault",
    ]
    assert values(responses, "response_id", "fault") == multiset(
        (1, None), (1, None), (None, "parse"), (2, None)
    )
    assert values(extract_valid_rows(responses, DETAILS), "question_id") == multiset(
        *[None, None, 5] * 2
    )
    assert (
        values(
            validate_responses(make_df(spark, WINDOW.responses, []), WINDOW), "fault"
        )
        == multiset()
    )


def test_quarantine_preserves_record_with_all_validation_errors(spark):
    record = header(observation_id="x", observation_title=None, Tracer_id=1)
    body = {HEADERS.name: [header(), record, None], DETAILS.name: "no array"}
    first, second = find_bad_records(
        make_df(spark, WINDOW.responses, [{"body": body}]), WINDOW
    ).collect()
    assert (first.position, json.loads(first.record_json)) == (1, record)
    assert dict(first.faults) == {
        "Tracer_id": "unknown_field",
        "observation_id": "bad_value",
        "observation_title": "missing_value",
    }
    assert (second.position, second.record_json, dict(second.faults)) == (
        2,
        "null",
        {"": "not_object"},
    )
