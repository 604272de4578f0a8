WITH entities AS (
    SELECT 'programs' AS table_name, environment, NULL::BIGINT AS site_id, program_id AS entity_id,
           to_json(programs) AS content
    FROM programs QUALIFY row_number() OVER (
        PARTITION BY environment, program_id
        ORDER BY last_updated DESC, program_name DESC, program_description DESC, is_active DESC
    ) = 1
    UNION ALL
    SELECT 'hco_details', environment, site_id, site_id, to_json(hco_details)
    FROM hco_details QUALIFY row_number() OVER (
        PARTITION BY environment, site_id
        ORDER BY last_updated DESC, hco_id DESC, site_name DESC, zip DESC, state DESC, city DESC,
                 address DESC, organization_type DESC, accreditation_status DESC
    ) = 1
    UNION ALL
    SELECT 'tracer_details', environment, site_id, tracer_id, to_json(tracer_details)
    FROM tracer_details QUALIFY row_number() OVER (
        PARTITION BY environment, site_id, tracer_id
        ORDER BY last_updated DESC, program_id DESC, category_name DESC, tracer_name DESC,
                 tracer_status DESC, tracer_type DESC, is_locked_system_tracer DESC,
                 tracer_instructions DESC, updated_by_fullname DESC, updated_by_email DESC
    ) = 1
)
SELECT own.table_name, own.environment, own.site_id, own.entity_id,
       CASE WHEN usual.content IS NULL THEN 'missing' ELSE 'differs' END AS drift,
       CASE drift WHEN 'differs' THEN array_to_string([
           name FOR name IN json_keys(own.content)
           IF name NOT IN ('created_at', 'last_updated', 'environment')
              AND (own.content ->> name) IS DISTINCT FROM (usual.content ->> name)
       ], ',') END AS changed_columns
FROM entities own
LEFT JOIN (FROM entities WHERE environment = 'production') usual
    ON usual.table_name = own.table_name AND usual.entity_id = own.entity_id
   AND usual.site_id IS NOT DISTINCT FROM own.site_id
WHERE own.environment <> 'production' AND (drift = 'missing' OR changed_columns <> '')
