-- uses: sound_records
SELECT try_cast(record ->> 'tracer_id' AS BIGINT) AS tracer_id,
       try_cast(record ->> 'observation_id' AS BIGINT) AS observation_id,
       record ->> 'observation_title' AS observation_title,
       record ->> 'contracted_service' AS contracted_service,
       record ->> 'survey_team' AS survey_team,
       record ->> 'staff_interviewed' AS staff_interviewed,
       record ->> 'medical_staff_involved' AS medical_staff_involved,
       record ->> 'location' AS location,
       record ->> 'equipment_observed' AS equipment_observed,
       record ->> 'unique_identifier' AS unique_identifier,
       try_cast(record ->> 'total_completed_observations' AS BIGINT) AS total_completed_observations,
       record ->> 'observation_note' AS observation_note,
       record ->> 'observation_status' AS observation_status,
       record ->> 'department' AS department,
       record ->> 'department_level_2' AS department_level_2,
       record ->> 'department_level_3' AS department_level_3,
       try_cast(record ->> 'observation_date' AS TIMESTAMPTZ) AS observation_date,
       try_cast(record ->> 'last_updated' AS TIMESTAMPTZ) AS last_updated,
       record ->> 'updated_by_fullname' AS updated_by_fullname,
       record ->> 'updated_by_email' AS updated_by_email,
       coalesce(record ->> 'environment', 'production') AS environment,
       site_id
FROM sound_records WHERE table_name = 'observation_headers'
