"""Tests comparing approximate aggregates with exact counts and ranks."""

from __future__ import annotations

import math

import pytest

from auditlake.plans.statements import get_plan_sql
from auditlake.reports import plans as reports
from tests.support import create_duckdb_connection, values


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_program_summary_is_within_tolerance_with_exact_timestamps(
    spark, data_dir
):
    exact = sorted(
        create_duckdb_connection(data_dir)
        .sql(get_plan_sql("program_summary"))
        .fetchall()
    )
    estimated = sorted(
        values(reports.program_summary_approx(spark, data_dir)).elements()
    )
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:3] + estimated_row[4:] == exact_row[:3] + exact_row[4:]
        assert is_close(estimated_row[3], exact_row[3])


def test_merged_daily_sketches_are_within_tolerance_for_every_period(spark, data_dir):
    exact = create_duckdb_connection(data_dir).sql("""
        SELECT grain, date_trunc(grain, observation_date)::DATE, count(*), count(DISTINCT site_id),
               count(DISTINCT nullif(lower(trim(updated_by_email, ' ')), '')), count(DISTINCT observation_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM observation_headers)
        WHERE environment = 'production' GROUP BY ALL ORDER BY ALL
    """)
    estimated = sorted(
        values(reports.distinct_counts_rollup_approx(spark, data_dir)).elements()
    )
    for estimated_row, exact_row in zip(estimated, exact.fetchall(), strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert all(map(is_close, estimated_row[3:], exact_row[3:]))


def test_lag_percentile_rank_error_is_within_half_percent(spark, data_dir):
    by_month = create_duckdb_connection(data_dir).sql("""
        SELECT date_trunc('month', last_updated)::DATE,
               list_sort(list((epoch_us(last_updated) - epoch_us(observation_date)) / 3600000000))
        FROM (SELECT DISTINCT observation_id, observation_date, last_updated FROM observation_headers
              WHERE environment = 'production')
        GROUP BY ALL
    """)
    lags = dict(by_month.fetchall())
    estimated = sorted(
        values(reports.entry_lag_quantiles_approx(spark, data_dir)).elements()
    )
    assert [row[:3] for row in estimated] == [
        (m, p, len(lags[m])) for m in sorted(lags) for p in (50, 90, 95, 99)
    ]
    for month, percentile, n, lag in estimated:
        min_rank = math.floor((percentile - 0.5) * n / 100)
        max_rank = math.ceil((percentile + 0.5) * n / 100)
        assert (
            lags[month][max(min_rank, 1) - 1]
            <= lag
            <= lags[month][min(max_rank, n) - 1]
        )
