"""Tests for reports and data quality checks, using small inputs with hand-calculated expected results."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import date, datetime

import pytest

from auditlake.quality import plans as quality
from auditlake.reports import plans as reports
from auditlake.schemas import (
    CONFIG_DOCUMENTS,
    DETAILS,
    HEADERS,
    MASTER_RESPONSES,
    PROGRAMS,
    SITES,
    SUMMARY,
    SUMMARY_RESPONSES,
    TRACERS,
    WINDOW_RESPONSES,
)
from auditlake.validation.settings_documents import RETENTION
from tests.awkward import settings_with
from tests.support import ALL_TABLES, add_file, multiset, header, values


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on the given rows and normalizes the result.

    Floats are rounded. Dates and timestamps become strings, with the time omitted at midnight.
    """

    def normalize(value):
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d %H:%M}".removesuffix(" 00:00")
        return (
            round(value, 4)
            if isinstance(value, float)
            else str(value) if isinstance(value, date) else value
        )

    def run_plan(plan, *inputs):
        for spec in ALL_TABLES:
            add_file(
                tmp_path,
                spec,
                [row for tables in inputs for row in tables.get(spec, [])],
            )
        return Counter(
            tuple(map(normalize, row))
            for row in values(plan(spark, str(tmp_path))).elements()
        )

    return run_plan


def table(spec, columns: str, *rows):
    return {spec: [dict(zip(columns.split(), row)) for row in rows]}


def audit(number, day="2024-01-10", *scores, site=1, **fields):
    """Build the header and detail rows for one observation.

    Each score is a ``(numerator, denominator)`` pair. Question IDs are assigned in order, starting at 1.
    """
    answers = [
        (number, question_id, *score) for question_id, score in enumerate(scores, 1)
    ]
    header_row = header(number, **{"site_id": site, "observation_date": day, **fields})
    return {HEADERS: [header_row]} | table(
        DETAILS, "observation_id question_id numerator denominator", *answers
    )


PASS, FAIL = (1, 1), (0, 1)


def test_observation_scores_count_only_distinct_valid_answers(run):
    original = audit(1, "2024-01-01", (1, 2), (3, 3), (4, 3), (0, 0), (None, 1))
    revised = audit(1, "2024-01-02", (2, 2), site=None, last_updated="2024-02-01")
    assert run(
        reports.observation_scores,
        original,
        original,
        revised,
        audit(2),
        audit(3, environment="Production"),
    ) == multiset(
        (1, None, 1, "2024-01-02", 3, 1, 6, 7, 0.8571),
        (2, 1, 1, "2024-01-10", 0, 0, 0, 0, None),
    )


def test_previous_compliance_is_null_after_missing_month(run):
    tracers = table(TRACERS, "program_id", [7], [7])
    audits = [
        audit(1, "2023-10-31 23:59", (1, 4)),
        audit(2, "2023-12-01", (1, 2)),
        audit(3, "2024-01-01", PASS),
    ]
    assert run(
        reports.program_monthly_compliance,
        tracers,
        *audits,
        audit(4, "2023-11-01", PASS, tracer_id=2),
    ) == multiset(
        (7, "2023-10-01", 1, 1, 1, 4, 0.25, None),
        (7, "2023-12-01", 1, 1, 1, 2, 0.5, None),
        (7, "2024-01-01", 1, 1, 1, 1, 1.0, 0.5),
    )


def test_department_rollup_normalizes_case_and_whitespace(run):
    padded_audit = audit(
        1, "2024-01-10", (1, 2), department=" ICU", department_level_3="Bay"
    )
    lowercase_audit = audit(
        2, "2024-01-10", (2, 2), department="icu", department_level_2=" "
    )
    assert run(reports.department_rollup, padded_audit, lowercase_audit) == multiset(
        (1, 0, "", "", "", 2, 3, 4, 0.75),
        (1, 1, "icu", "", "", 2, 3, 4, 0.75),
        (1, 2, "icu", "(none)", "", 2, 3, 4, 0.75),
        (1, 3, "icu", "(none)", "bay", 1, 1, 2, 0.5),
        (1, 3, "icu", "(none)", "(none)", 1, 2, 2, 1.0),
    )


def test_category_scorecard_compares_organization_with_pooled_peers(run):
    sites = table(SITES, "site_id hco_id", (1, 10), (2, 10), (3, 30), (4, 40))
    tracers = table(
        TRACERS, "site_id category_name", (1, "a"), (2, "a"), (3, "a"), (4, "A")
    )
    audits = [
        audit(n, "2024-01-10", score, site=n)
        for n, score in enumerate([PASS, (1, 4), (9, 10), FAIL], 1)
    ]
    assert run(reports.category_scorecard, sites, tracers, *audits) == multiset(
        (10, "a", 2, 2, 5, 0.4, 0.9),
        (30, "a", 1, 9, 10, 0.9, 0.4),
        (40, "A", 1, 0, 1, 0.0, None),
    )


def test_weakest_questions_break_ties_by_larger_denominator(run):
    audits = [
        audit(n, "2024-01-10", (1, 2), (2, 4), (1, 2), PASS, *[FAIL] * (n > 0))
        for n in range(5)
    ]
    assert run(reports.weakest_questions, *audits) == multiset(
        (1, 1, 2, 5, 10, 20, 0.5), (1, 2, 1, 5, 5, 10, 0.5), (1, 3, 3, 5, 5, 10, 0.5)
    )


def test_tied_sites_share_rank_and_next_rank_is_skipped(run):
    sites = table(SITES, "site_id organization_type", [1], [2], [3], [4], (5, "Lab"))
    audits = [
        audit(n, "2024-01-10", score, site=n)
        for n, score in enumerate([(3, 4), (6, 8), (1, 4), FAIL, PASS], 1)
    ]
    assert run(reports.site_peer_ranking, sites, *audits) == multiset(
        (1, None, 4, 0.75, 4, 1, 0.5),
        (2, None, 8, 0.75, 4, 1, 0.5),
        (3, None, 4, 0.25, 4, 3, 0.5),
        (4, None, 1, 0.0, 4, 4, 0.5),
        (5, "Lab", 1, 1.0, 1, 1, 1.0),
    )


def test_compliance_drop_at_threshold_within_four_weeks_triggers_alert(run):
    at_threshold = [
        audit(1, "2024-01-01", (19, 20)),
        audit(2, "2024-02-04 23:59", (16, 20)),
    ]
    below_threshold = [
        audit(3, "2024-01-01", (19, 20), site=2),
        audit(4, "2024-01-08", (801, 1000), site=2),
    ]
    outside_window = [
        audit(5, "2024-01-07", (20, 20), site=3),
        audit(6, "2024-02-05", (0, 20), site=3),
    ]
    small_sample = [
        audit(7, "2024-01-01", (20, 20), site=4),
        audit(8, "2024-01-08", (0, 19), site=4),
    ]
    alerts = run(
        reports.compliance_drop_alerts,
        *at_threshold,
        *below_threshold,
        *outside_window,
        *small_sample,
    )
    assert alerts == multiset((1, "2024-01-29", 20, 0.8, 20, 0.95))


def test_answer_facts_join_latest_dimensions_and_keep_unmatched_rows(run):
    programs = table(
        PROGRAMS,
        "program_name last_updated",
        ("Old", "2023-01-01"),
        ("New", "2024-01-01"),
    )
    dimensions = [
        programs,
        table(TRACERS, "category_name", ["a"], ["b"]),
        table(SITES, "hco_id state", (5, "IL")),
    ]
    audits = [
        audit(1, "2024-01-10", PASS, department="ICU "),
        audit(2, "2024-01-10", FAIL, site=None),
    ]
    assert run(reports.answer_fact_build, *dimensions, *audits) == multiset(
        (1, 1, 1, 1, "2024-01-10", 1, 1, "ICU ", "b", 1, "New", 5, "IL"),
        (2, 1, 0, 1, "2024-01-10", None, 1, *[None] * 6),
    )


def test_finding_episode_stays_open_until_check_passes(run):
    checks = [
        (1, "01", FAIL),
        (2, "02", PASS),
        (2, "02", FAIL),
        (3, "03", PASS),
        (4, "03", FAIL),
    ]
    assert run(
        reports.finding_episodes,
        *[audit(n, f"2024-01-{day}", score) for n, day, score in checks],
    ) == multiset(
        (1, 1, 1, "2024-01-01", "2024-01-02", 2, "2024-01-03"),
        (1, 1, 4, "2024-01-03", "2024-01-03", 1, None),
    )


def test_resolution_curve_right_censors_open_episodes(run):
    audits = [
        audit(1, "2024-01-01", FAIL, FAIL),
        audit(2, "2024-01-02", PASS),
        audit(3, "2024-01-15", PASS, PASS),
    ]
    open_finding = audit(4, "2024-01-20", FAIL)
    sites = table(SITES, "organization_type", ["Lab"])
    assert run(
        reports.finding_resolution_curve, sites, *audits, open_finding
    ) == multiset(
        ("Lab", 1, 3, 1, 0.6667), ("Lab", 2, 2, 0, 0.6667), ("Lab", 3, 1, 1, 0.0)
    )


def test_cofailure_lift_counts_only_observations_with_both_questions(run):
    outcomes = (
        [(FAIL, FAIL)] * 3 + [(FAIL, PASS, FAIL)] + [(PASS, PASS)] * 4 + [(FAIL,)]
    )
    audits = [audit(n, "2024-01-10", *scores) for n, scores in enumerate(outcomes)]
    assert run(reports.question_cofailure, *audits, *audits) == multiset(
        (1, 2, 8, 4, 3, 3, 2.0)
    )


def test_choice_distribution_counts_each_choice_once_per_observation(run):
    rows = [
        (1, 1, "Gown, gown,,Mask"),
        (1, 1, "MASK"),
        (2, 1, "mask"),
        (3, 1, " ,"),
        (4, 1, "Gown", True),
    ]
    answers = table(
        DETAILS, "observation_id question_id multiple_choices is_not_applicable", *rows
    )
    assert run(reports.choice_distribution, answers) == multiset(
        (1, "gown", 1, 2, 0.5), (1, "mask", 2, 2, 1.0)
    )


def test_site_activity_seven_day_lookback_is_inclusive(run):
    sites = table(SITES, "accreditation_status", ["Accredited"], ["Denied"])
    licenses = table(
        SUMMARY,
        "site_id program_id has_active_license",
        (1, 1, True),
        (1, 2, True),
        (1, 3, None),
    )
    tracers = table(
        TRACERS,
        "tracer_id tracer_status",
        (1, "Published"),
        (2, "Published"),
        (3, "Draft"),
    )
    audits = [
        audit(1, "2024-01-23 12:00"),
        audit(2, "2024-01-23 11:59", tracer_id=2),
        audit(3, "2024-01-29", tracer_id=3),
    ]
    assert run(
        reports.accredited_site_activity, sites, licenses, tracers, *audits
    ) == multiset((1, 1, 2, 1, 1, "2024-01-23 12:00"), (1, 2, 0, 0, 0, None))


def test_tracer_is_overdue_after_thirty_days_unused_at_its_site(run):
    tracers = table(
        TRACERS,
        "tracer_id tracer_status",
        *[(n, "Published") for n in (1, 2, 3)],
        (4, "published"),
    )
    counted_audits = [
        audit(1, "2023-12-31 12:00"),
        audit(2, "2023-12-31 11:59", tracer_id=2),
    ]
    ignored_audits = [
        audit(3, "2024-02-01", tracer_id=3),
        audit(4, "2024-01-29", tracer_id=3, site=2),
    ]
    assert run(
        reports.overdue_tracers, tracers, *counted_audits, *ignored_audits
    ) == multiset((1, 2, 1, "x", "2023-12-31 11:59", 30), (1, 3, 1, "x", None, None))


def test_unpublished_tracer_use_checks_status_as_of_observation_date(run):
    versions = table(
        TRACERS,
        "tracer_status last_updated",
        ("Draft", "2024-01-02"),
        ("Published", "2024-01-04"),
    )
    assert run(
        reports.unpublished_tracer_use,
        versions,
        *[audit(n, f"2024-01-0{n}") for n in range(1, 6)],
    ) == multiset(
        (1, 1, None, 1, "2024-01-01", "2024-01-01"),
        (1, 1, "Draft", 2, "2024-01-02", "2024-01-03"),
    )


def test_auditor_leniency_compares_with_peers_on_same_question(run):
    checks = [("a", PASS, FAIL), ("A ", PASS), ("b", FAIL), ("b", PASS)]
    audits = [
        audit(n, "2024-01-10", *scores, updated_by_email=email)
        for n, (email, *scores) in enumerate(checks)
    ]
    assert run(reports.auditor_leniency, *audits) == multiset(
        ("a", 2, 0, 1.0, 0.0), ("b", 2, 1, 0.0, None)
    )


def test_gap_of_exactly_one_hour_does_not_split_auditor_round(run):
    times = [
        "2024-01-01 23:30",
        "2024-01-02 00:30",
        "2024-01-02 00:30",
        "2024-01-02 01:30:00.000001",
    ]
    audits = [
        audit(n, time, tracer_id=n % 2, updated_by_email=" A"[n % 2 :])
        for n, time in enumerate(times)
    ]
    assert run(reports.auditor_rounds, *audits) == multiset(
        ("a", 1, "2024-01-01 23:30", "2024-01-02 00:30", 3, 2),
        ("a", 1, "2024-01-02 01:30", "2024-01-02 01:30", 1, 1),
    )


def test_entry_is_late_only_when_first_version_lags_over_one_week(run):
    entries = [(1, "17"), (2, "17 00:30"), (3, "09 23:00"), (4, "10 01:00"), (4, "29")]
    audits = [audit(n, last_updated=f"2024-01-{time}") for n, time in entries]
    assert run(reports.late_entry_report, *audits) == multiset(
        (1, "2024-01-01", 4, 1, 1, 84.5, 168.5)
    )


def test_review_sample_selects_five_lowest_hashes_per_site(run):
    sampled_ids = sorted(
        range(8), key=lambda n: hashlib.sha256(f"review-1:{n}".encode()).hexdigest()
    )[:5]
    assert run(
        reports.review_sample,
        *map(audit, range(8)),
        audit(9, site=2),
        audit(10, site=None),
    ) == multiset(
        *[(1, rank, n, "2024-01-10", 8, 1.6) for rank, n in enumerate(sampled_ids, 1)],
        (2, 1, 9, "2024-01-10", 1, 1.0),
    )


def test_snapshot_changes_skip_malformed_snapshot(run):
    def make_snapshot(*licenses):
        return {
            SUMMARY.name: [
                {"site_id": site, "program_id": 1, "has_active_license": active}
                for site, active in licenses
            ]
        }

    snapshots = [
        make_snapshot((1, True), (2, True), (3, True)),
        "<html>",
        make_snapshot((1, None), ("2", True), (2, False), (4, True)),
    ]
    responses = table(
        SUMMARY_RESPONSES,
        "response_id snapshot_id body",
        *[(n, n, s) for n, s in enumerate(snapshots)],
    )
    assert run(reports.snapshot_changes, responses) == multiset(
        (2, 0, 1, 1, "license_lost", True, False),
        (2, 0, 3, 1, "removed", True, None),
        (2, 0, 4, 1, "added", None, True),
    )


def test_accreditation_period_ends_at_start_of_next_period(run):
    sites = table(
        SITES,
        "accreditation_status last_updated",
        ("A", "2024-01-02"),
        (None, "2024-01-02"),
        ("A", "2024-01-03"),
    )
    responses = table(
        MASTER_RESPONSES,
        "fetched_at body",
        ("2024-01-04", {SITES.name: [{"hco_id": 1, "site_id": 1, "site_name": "x"}]}),
    )
    audits = [audit(n, f"2024-01-0{n}") for n in range(1, 5)]
    assert run(reports.accreditation_history, sites, responses, *audits) == multiset(
        (1, "A", "2024-01-02", "2024-01-04", 2), (1, None, "2024-01-04", None, 1)
    )


def test_revision_log_lists_changed_columns(run):
    changes = {"location": "", "site": 2}
    versions = [
        audit(1, last_updated=f"2024-01-1{n}", **fields)
        for n, fields in enumerate([{}, changes, changes])
    ]
    assert run(reports.header_revision_log, *versions, *versions) == multiset(
        (1, 2, "2024-01-11", "2024-01-10", None, "location,site_id"),
        (1, 3, "2024-01-12", "2024-01-11", None, ""),
    )


def test_settings_change_log_compares_with_last_valid_document(run):
    documents = [
        (n, f"2024-01-0{n}", settings_with({RETENTION: days}))
        for n, days in enumerate([30, 0, 60, 60], 1)
    ]
    changes = run(
        reports.settings_change_log,
        table(CONFIG_DOCUMENTS, "config_id submitted_at body", *documents),
    )
    assert changes == multiset((1, "x", "2024-01-03", 3, 1, RETENTION, "30", "60"))


def test_sites_are_grouped_transitively_by_name_or_address(run):
    rows = [
        (3, 1, "North"),
        (2, 1, " north", "1 Main", "01234-5678"),
        (1, 2, "Other", "1 MAIN", "01234"),
    ]
    rows += [(4, 3, "North", "", "01234"), (5, 4, "Fifth", "", "01234")]
    groups = run(
        reports.site_identity_groups,
        table(SITES, "site_id hco_id site_name address zip", *rows),
    )
    assert groups == multiset((1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1))


def test_feed_health_classifies_each_response_by_first_error(run):
    window_rows = [
        (None, None),
        (500, "é"),
        (200, "[]"),
        (200, '{"observation_details":[1]}'),
        (399, "{}"),
    ]
    responses = table(WINDOW_RESPONSES, "http_status body", *window_rows) | table(
        SUMMARY_RESPONSES, "body", ["{}"]
    )
    assert run(quality.feed_health_daily, responses) == multiset(
        ("window", "2024-01-01", 5, 1, 2, 1, 0, 1, 33),
        ("summary", "2024-01-01", 1, 0, 0, 0, 1, 0, 2),
    )


def test_refetch_worklist_excludes_only_windows_with_valid_response(run):
    attempts = [
        (1, "a", "2024-01-01", 200, "{}"),
        (2, "a", "2024-01-02", 500),
        (3, "b", "2024-01-01", 500),
    ]
    attempts += [(4, "b", "2024-01-03", None), (5, "b", "2024-01-03", 200, "{")]
    responses = table(
        WINDOW_RESPONSES, "response_id from_date fetched_at http_status body", *attempts
    )
    assert run(quality.refetch_worklist, responses) == multiset(
        (1, "b", "x", 3, "2024-01-01", "2024-01-03", "parse", 200)
    )


def test_fetch_coverage_merges_adjacent_windows_and_ignores_invalid_ranges(run):
    windows = [
        ("2023-12-01", "2024-01-05"),
        ("01/06/2024", "2024-01-10"),
        ("2024-01-12", "2024-01-28"),
    ]
    windows += [("2024-01-29", "2024-01-11"), ("2024-1-11", "2024-01-29")]
    responses = table(
        WINDOW_RESPONSES,
        "from_date thru_date body",
        *[(*date_range, "{}") for date_range in windows],
    )
    assert run(
        quality.fetch_coverage_gaps, responses, table(SITES, "site_id", [1], [2])
    ) == multiset(
        (1, "2024-01-11", "2024-01-11", 1),
        (1, "2024-01-29", "2024-01-29", 1),
        (2, "2024-01-01", "2024-01-29", 29),
    )


def test_fetch_yield_classifies_headers_as_new_revised_or_duplicate(run):
    records = [
        header(1),
        header(1, last_updated="2024-01-11T00:00:00"),
        header(2),
        header(2),
    ]
    responses = table(
        WINDOW_RESPONSES,
        "response_id fetched_at body",
        *[(n, f"2024-01-2{n}", {HEADERS.name: records}) for n in (1, 2)],
    )
    assert run(quality.fetch_yield_daily, responses, audit(1)) == multiset(
        ("2024-01-21", 4, 1, 1, 2), ("2024-01-22", 4, 0, 0, 4)
    )


def test_schema_drift_groups_fields_by_case_sensitive_name_and_type(run):
    records = [
        {"numerator": 1},
        {"numerator": 1.5},
        {"numerator": "1", "Numerator": {"inner": None}},
        7,
    ]
    times = ("2024-01-01", "2024-01-01")
    assert run(
        quality.schema_drift_report,
        table(WINDOW_RESPONSES, "body", [{DETAILS.name: records}]),
    ) == multiset(
        (DETAILS.name, "numerator", "number", 2, 1, *times, True),
        (DETAILS.name, "numerator", "string", 1, 1, *times, True),
        (DETAILS.name, "Numerator", "object", 1, 1, *times, False),
    )


def test_referential_integrity_requires_parent_in_same_environment(run):
    enrollments = table(SUMMARY, "site_id program_id", (1, 1), (None, 2), (1, 2))
    programs = table(PROGRAMS, "program_id environment", [1], [1], (2, "testing"))
    assert run(
        quality.referential_integrity_report,
        enrollments,
        programs,
        table(SITES, "site_id", [1]),
    ) == multiset(
        (SUMMARY.name, SITES.name, "production", 3, 1, 0, 0),
        (SUMMARY.name, PROGRAMS.name, "production", 3, 0, 2, 1),
    )


def test_reconciliation_counts_loaded_observations_within_reported_period(run):
    summary_rows = [
        (1, 1, 2, "2024-01-02", "2024-01-03"),
        (1, 2, 1),
        (1, 3),
        (1, 4, 1),
        (1, 4, 5),
    ]
    summary = table(
        SUMMARY,
        "site_id program_id observations_found updated_from updated_thru",
        *summary_rows,
    )
    audits = [audit(n, last_updated=f"2024-01-0{n}") for n in (1, 2, 2, 3, 4)]
    assert run(
        quality.summary_reconciliation,
        summary,
        table(TRACERS, "program_id", [1], [2], [3]),
        *audits,
    ) == multiset(
        (1, 1, 2, 2, 0, "match"),
        (1, 2, 1, 4, 3, "extra"),
        (1, 3, None, 4, None, "unreported"),
        (1, 4, 5, 0, -5, "missing"),
    )


def test_environment_drift_compares_with_production_ignoring_timestamps(run):
    rows = [
        (1, "a"),
        (2, "b"),
        (1, "a", "testing", "2020-01-01"),
        (2, "B", "testing"),
        (3, "c", "testing"),
    ]
    programs = table(
        PROGRAMS, "program_id program_name environment last_updated", *rows
    )
    assert run(quality.environment_drift, programs) == multiset(
        (PROGRAMS.name, "testing", None, 2, "differs", "program_name"),
        (PROGRAMS.name, "testing", None, 3, "missing", None),
    )


def test_column_profile_distinguishes_null_from_blank(run):
    profile = run(
        quality.column_profile,
        table(
            PROGRAMS, "program_description", [None], [""], [" "], ["é😀\t"], ["é😀\t"]
        ),
    )
    assert profile >= multiset(
        (PROGRAMS.name, "program_description", 5, 1, 3, 2, 2, 3),
        (PROGRAMS.name, "program_id", 5, 0, 1, 5, None, None),
        (SITES.name, "zip", 0, 0, 0, 0, 0, None),
    )


def test_answer_rules_flag_invalid_values_and_conflicts(run):
    rows = [
        (None, 1, 9, 1),
        (1, 1, 1, None),
        (1, 2, 0, 0),
        (1, 3, 2, 1),
        (1, 3, 1, 1),
        (1, 4, 2, 1, True),
    ]
    answers = table(
        DETAILS,
        "observation_id question_id numerator denominator is_not_applicable",
        *rows,
        *[(1, 5, 1, 1)] * 2,
    )
    assert run(quality.answer_rule_violations, answers) == multiset(
        (None, 1, "missing_id", 1),
        (1, 1, "half_score", 1),
        (1, 2, "bad_denominator", 1),
        (1, 3, "out_of_range", 1),
        (1, 3, "conflict", 2),
    )
