WITH versions AS (
    SELECT *, (dense_rank() OVER (PARTITION BY observation_id ORDER BY last_updated))::INT AS version
    FROM observation_headers WHERE environment = 'production'
    QUALIFY row_number() OVER (
        PARTITION BY observation_id, last_updated
        ORDER BY tracer_id DESC, observation_title DESC, contracted_service DESC,
                 survey_team DESC, staff_interviewed DESC, medical_staff_involved DESC,
                 location DESC, equipment_observed DESC, unique_identifier DESC,
                 total_completed_observations DESC, observation_note DESC,
                 observation_status DESC, department DESC, department_level_2 DESC,
                 department_level_3 DESC, observation_date DESC, updated_by_fullname DESC,
                 updated_by_email DESC, site_id DESC
    ) = 1
), compared AS (
    SELECT later.observation_id, later.version, later.last_updated, earlier.last_updated AS previous_updated,
           later.updated_by_email, to_json(later) AS new_row, to_json(earlier) AS old_row
    FROM versions later
    JOIN versions earlier ON earlier.observation_id = later.observation_id AND earlier.version = later.version - 1
)
SELECT * EXCLUDE (new_row, old_row), coalesce(array_to_string([
    name FOR name IN json_keys(new_row)
    IF name NOT IN ('last_updated', 'version') AND (new_row ->> name) IS DISTINCT FROM (old_row ->> name)
], ','), '') AS changed_columns
FROM compared
