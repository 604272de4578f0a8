-- uses: fetched_tracers
WITH versions AS (
    SELECT * FROM (
        SELECT *, true AS is_stored FROM tracer_details UNION ALL SELECT *, false FROM fetched_tracers
    )
    QUALIFY row_number() OVER (
        PARTITION BY is_stored, environment, site_id, tracer_id
        ORDER BY last_updated DESC, program_id DESC, category_name DESC, tracer_name DESC,
                 tracer_status DESC, tracer_type DESC, is_locked_system_tracer DESC,
                 tracer_instructions DESC, updated_by_fullname DESC, updated_by_email DESC,
                 created_at DESC
    ) = 1
)
SELECT * EXCLUDE (is_stored)
         REPLACE (coalesce(max(created_at) FILTER (is_stored) OVER tracer, created_at) AS created_at),
       CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER tracer = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM versions
WINDOW tracer AS (PARTITION BY environment, site_id, tracer_id)
QUALIFY row_number() OVER (tracer ORDER BY last_updated DESC, is_stored DESC) = 1
