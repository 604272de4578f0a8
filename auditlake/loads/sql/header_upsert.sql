-- uses: window_load_headers
SELECT * FROM window_load_headers
QUALIFY row_number() OVER (
    PARTITION BY environment, observation_id
    ORDER BY last_updated DESC, tracer_id DESC, observation_title DESC, contracted_service DESC,
             survey_team DESC, staff_interviewed DESC, medical_staff_involved DESC, location DESC,
             equipment_observed DESC, unique_identifier DESC, total_completed_observations DESC,
             observation_note DESC, observation_status DESC, department DESC,
             department_level_2 DESC, department_level_3 DESC, observation_date DESC,
             updated_by_fullname DESC, updated_by_email DESC, site_id DESC
) = 1
