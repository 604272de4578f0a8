"""Tests for the four standard reports, as functions and as persistent views, using manually verified data."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from auditlake import Audits, DataFolder, StoredAudits
from auditlake.loads.merge import merge_stored_headers
from auditlake.plans.context import CLOCK, load_tables
from auditlake.reports import standard
from auditlake.schemas import HEADERS, PROGRAMS, SITES, STORED_TABLES, SUMMARY, TRACERS
from auditlake.settings import ENVIRONMENTS
from tests.support import (
    utc_time,
    make_audits,
    multiset,
    make_df,
    physical_plan,
    values,
)


def rows(columns: str, *row_values) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in row_values]


@pytest.fixture(scope="module")
def audits(spark):
    return make_audits(
        spark,
        {
            PROGRAMS: rows(
                "program_id program_name is_active environment",
                *[
                    (1, "Hospital"),
                    (2, "Lab", False),
                    (4, "Hospice"),
                    (5, "Pilot", True, "testing"),
                ],
                *[(6, "Clinic"), (6, "Clinic"), (6, "Day Clinic")],
            ),
            SITES: rows(
                "site_id accreditation_status environment",
                *[
                    (10, "Accredited"),
                    (11, "Accredited"),
                    (12, "accredited"),
                    (13, None),
                ],
                *[
                    (14, "Accredited", "testing"),
                    (15, "Accredited"),
                    (16, "Accredited"),
                ],
            ),
            TRACERS: rows(
                "tracer_id tracer_status environment",
                *[
                    (1, "Published"),
                    (1, "Archived"),
                    (3, "published"),
                    (4, "Published", "testing"),
                ],
            ),
            SUMMARY: rows(
                "site_id program_id has_active_license environment",
                *[
                    (10, 1, True),
                    (10, 2, True),
                    (10, 4, True, "testing"),
                    (11, 1, False),
                ],
                *[
                    (12, 6, True),
                    (13, 6, True),
                    (14, 6, True),
                    (15, 6, None),
                    (None, 6, True),
                ],
            ),
            HEADERS: rows(
                "observation_id site_id observation_date environment",
                *[(100, 10, "2024-01-23 12:00"), (100, 10, "2024-01-23 12:00")],
                *[
                    (101, 10, "2024-01-23 11:59:59"),
                    (101, 11, "2024-01-01"),
                    (102, 11, "2024-02-05"),
                ],
                *[(103, 10, "2024-01-29", "testing"), (104, None, "2024-01-29")],
            ),
        },
    )


def test_active_tracers_require_exact_status_match(audits):
    assert values(standard.active_tracers(audits), "tracer_id") == multiset(1)


def test_recent_observations_include_lower_bound_duplicates_and_future_dates(audits):
    assert values(
        standard.recent_observations(audits, CLOCK), "observation_id"
    ) == multiset(100, 100, 102, 104)


def test_accredited_organizations_require_accredited_status_and_active_license(audits):
    assert values(
        standard.accredited_organizations(audits), "site_id", "program_id"
    ) == multiset((10, 1), (10, 2))


def test_program_summary_counts_multi_site_observation_once_per_program(audits):
    assert values(standard.program_summary(audits)) == multiset(
        (1, "Hospital", 2, 3, utc_time("2024-01-01"), utc_time("2024-02-05")),
        (2, "Lab", 1, 2, utc_time("2024-01-23 11:59:59"), utc_time("2024-01-23 12:00")),
        (4, "Hospice", 0, 0, None, None),
        (6, "Clinic", 4, 0, None, None),
        (6, "Day Clinic", 4, 0, None, None),
    )


def test_program_summary_prunes_header_columns_and_pushes_down_filter(
    spark, sample_dir
):
    plan = physical_plan(
        standard.program_summary(Audits(DataFolder(spark, sample_dir).read))
    )
    assert "observation_note" not in plan
    assert "EqualTo(environment,production)" in plan


def test_views_published_before_load_match_report_functions(warehouse, awkward_dir):
    for environment in ENVIRONMENTS:
        warehouse.publish_views(environment, CLOCK)
    assert warehouse.view("active_tracers").isEmpty()
    load_tables(warehouse, awkward_dir, *STORED_TABLES)
    for environment in ENVIRONMENTS:
        audits = Audits(warehouse.read, environment)
        reports = {
            "active_tracers": standard.active_tracers(audits),
            "recent_observations": standard.recent_observations(audits, CLOCK),
            "accredited_organizations": standard.accredited_organizations(audits),
            "program_summary": standard.program_summary(audits),
        }
        for name, report_df in reports.items():
            view_df = warehouse.view(name, environment)
            assert (view_df.dtypes, values(view_df)) == (
                report_df.dtypes,
                values(report_df),
            )


def test_recent_observations_view_uses_current_time_and_prunes_partitions(
    spark, warehouse
):
    warehouse.set_up()
    headers = [
        {"observation_id": n, "observation_date": datetime.now(UTC) - timedelta(days=n)}
        for n in (6, 8)
    ]
    warehouse.table(HEADERS).append(make_df(spark, HEADERS, headers))
    view_df = warehouse.view("recent_observations")
    assert values(view_df, "observation_id") == multiset(6)
    assert "PartitionFilters: [isnotnull(observation_day" in physical_plan(view_df)


def test_warehouse_reports_prune_partitions_and_read_merged_headers_without_shuffle(
    warehouse, awkward_dir
):
    baseline_audits = Audits(load_tables(warehouse, awkward_dir, HEADERS).read)
    recent_df = standard.recent_observations(StoredAudits(warehouse), CLOCK)
    assert values(recent_df) == values(
        standard.recent_observations(baseline_audits, CLOCK)
    )
    assert "PartitionFilters: [isnotnull(observation_day" in physical_plan(recent_df)

    merge_stored_headers(warehouse)
    columns = [column for column in HEADERS.columns if column != "observation_id"]
    merged_df = StoredAudits(warehouse, merged=True).current_headers(*columns)
    assert values(merged_df) == values(baseline_audits.current_headers(*columns))
    assert "Exchange" not in physical_plan(merged_df)


def test_setup_creates_missing_tables_and_views_and_preserves_existing_rows(
    spark, warehouse
):
    warehouse.table(PROGRAMS).append(make_df(spark, PROGRAMS, [{}]))
    warehouse.reopened().set_up()
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.database}")
        .where("NOT isTemporary")
        .count()
        == 6 + 4
    )
    assert warehouse.view("program_summary").count() == 1


def test_publish_views_rejects_unknown_environment(warehouse):
    with pytest.raises(ValueError, match="unknown environment"):
        warehouse.publish_views("Production")
