WITH counted AS (
    SELECT * FROM (SELECT *, unnest([true, false]) AS is_after FROM observation_headers)
    WHERE environment = 'production' AND (is_after OR last_updated < TIMESTAMPTZ '2024-01-16 00:00:00+00')
    QUALIFY row_number() OVER (
        PARTITION BY is_after, observation_id
        ORDER BY last_updated DESC, tracer_id DESC, observation_title DESC,
                 contracted_service DESC, survey_team DESC, staff_interviewed DESC,
                 medical_staff_involved DESC, location DESC, equipment_observed DESC,
                 unique_identifier DESC, total_completed_observations DESC, observation_note DESC,
                 observation_status DESC, department DESC, department_level_2 DESC,
                 department_level_3 DESC, observation_date DESC, updated_by_fullname DESC,
                 updated_by_email DESC, site_id DESC
    ) = 1
)
SELECT timezone('UTC', observation_date)::DATE AS observation_day, site_id,
       count(*) FILTER (NOT is_after) AS observations_before, count(*) FILTER (is_after) AS observations_after
FROM counted WHERE site_id IS NOT NULL GROUP BY ALL
