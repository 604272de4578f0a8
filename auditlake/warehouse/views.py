"""Persistent view definitions for the four standard reports.

Persistent views must be defined in SQL. Each returns the same rows as the corresponding function in
:mod:`auditlake.reports.standard`.
"""

from __future__ import annotations

from datetime import datetime

from auditlake.functions.text import sql_string
from auditlake.functions.times import DAY, timestamp_or_now_sql, to_micros
from auditlake.reports.standard import ACCREDITED, PUBLISHED, RECENT_PERIOD
from auditlake.schemas import HEADERS, SITES, TRACERS

ACTIVE_TRACERS = """
    SELECT {tracer_columns} FROM {database}.tracer_details
    WHERE environment = {environment} AND tracer_status = {published}
"""

# The lower bound is also applied to the day column, because only that filter enables partition pruning.
RECENT_OBSERVATIONS = """
    SELECT {header_columns} FROM {database}.observation_headers
    WHERE environment = {environment}
      AND observation_date >= timestamp_micros({since})
      AND observation_day >= date_from_unix_date(CAST(floor(({since}) / {day}) AS int))
"""

ACCREDITED_ORGANIZATIONS = """
    WITH sites AS (
        SELECT {site_columns} FROM {database}.hco_details
        WHERE environment = {environment} AND accreditation_status = {accredited}
    ), licences AS (
        SELECT * FROM {database}.observation_summary
        WHERE environment = {environment} AND has_active_license
    )
    SELECT sites.*, program_id, program_name, observations_found
    FROM sites JOIN licences ON licences.site_id = sites.site_id
"""

# Single-site observations are pre-aggregated per site, then summed per program. Only the few multi-site
# observations go through the join and a distinct count. The hash has the same purpose as in ``skew_join``.
PROGRAM_SUMMARY = """
    WITH enrolments AS (
        SELECT DISTINCT program_id, site_id FROM {database}.observation_summary
        WHERE environment = {environment} AND site_id IS NOT NULL
    ), sightings AS (
        SELECT observation_id, site_id, observation_date FROM {database}.observation_headers
        WHERE environment = {environment} AND site_id IS NOT NULL AND observation_id IS NOT NULL
    ), observations AS (
        SELECT observation_id, min(site_id) AS site_id, min(site_id) < max(site_id) AS is_shared
        FROM sightings GROUP BY observation_id
    ), sites AS (
        SELECT site_id, shared_id, 0 AS own, min(observation_date) AS earliest, max(observation_date) AS latest
        FROM sightings
        LEFT JOIN (SELECT observation_id AS shared_id FROM observations WHERE is_shared)
            ON shared_id = observation_id AND hash(shared_id) = hash(observation_id)
        GROUP BY site_id, shared_id
        UNION ALL
        SELECT site_id, NULL, count(*), NULL, NULL FROM observations WHERE NOT is_shared GROUP BY site_id
    ), totals AS (
        SELECT program_id, sum(own) + count(DISTINCT shared_id) AS observations,
               min(earliest) AS earliest_observation, max(latest) AS latest_observation
        FROM sites JOIN enrolments USING (site_id) GROUP BY program_id
    )
    SELECT program_id, program_name, coalesce(enrolled, 0) AS total_sites,
           coalesce(observations, 0) AS total_observations, earliest_observation, latest_observation
    FROM (SELECT DISTINCT program_id, program_name FROM {database}.programs WHERE environment = {environment})
    LEFT JOIN (SELECT program_id, count(*) AS enrolled FROM enrolments GROUP BY program_id) USING (program_id)
    LEFT JOIN totals USING (program_id)
"""

VIEWS = {
    "active_tracers": ACTIVE_TRACERS,
    "recent_observations": RECENT_OBSERVATIONS,
    "accredited_organizations": ACCREDITED_ORGANIZATIONS,
    "program_summary": PROGRAM_SUMMARY,
}


def view_name(report: str, environment: str) -> str:
    """Return the view name for a report in the given environment."""
    return f"vw_{report}_{environment}"


def view_sql(
    report: str, database: str, environment: str, clock: datetime | None
) -> str:
    """Build the SQL query for a view. If ``clock`` is ``None``, "recent" is relative to query time."""
    return VIEWS[report].format(
        database=database,
        environment=sql_string(environment),
        published=sql_string(PUBLISHED),
        accredited=sql_string(ACCREDITED),
        header_columns=", ".join(HEADERS.columns),
        site_columns=", ".join(SITES.columns),
        tracer_columns=", ".join(TRACERS.columns),
        since=f"unix_micros({timestamp_or_now_sql(clock)}) - {to_micros(RECENT_PERIOD)}",
        day=to_micros(DAY),
    )
