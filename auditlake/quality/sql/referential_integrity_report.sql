WITH children(child_table, parent_table, environment, ids, matched) AS (
    SELECT 'observation_details', 'observation_headers', environment, [observation_id], EXISTS (
        FROM observation_headers p
        WHERE p.environment = c.environment AND p.observation_id = c.observation_id
    ) FROM observation_details c
    UNION ALL
    SELECT 'observation_headers', 'observation_details', environment, [observation_id], EXISTS (
        FROM observation_details p
        WHERE p.environment = c.environment AND p.observation_id = c.observation_id
    ) FROM observation_headers c
    UNION ALL
    SELECT 'observation_headers', 'hco_details', environment, [site_id], EXISTS (
        FROM hco_details p
        WHERE p.environment = c.environment AND p.site_id = c.site_id
    ) FROM observation_headers c
    UNION ALL
    SELECT 'observation_headers', 'tracer_details', environment, [site_id, tracer_id], EXISTS (
        FROM tracer_details p
        WHERE p.environment = c.environment AND p.site_id = c.site_id AND p.tracer_id = c.tracer_id
    ) FROM observation_headers c
    UNION ALL
    SELECT 'observation_summary', 'hco_details', environment, [site_id], EXISTS (
        FROM hco_details p
        WHERE p.environment = c.environment AND p.site_id = c.site_id
    ) FROM observation_summary c
    UNION ALL
    SELECT 'observation_summary', 'programs', environment, [program_id], EXISTS (
        FROM programs p
        WHERE p.environment = c.environment AND p.program_id = c.program_id
    ) FROM observation_summary c
    UNION ALL
    SELECT 'tracer_details', 'hco_details', environment, [site_id], EXISTS (
        FROM hco_details p
        WHERE p.environment = c.environment AND p.site_id = c.site_id
    ) FROM tracer_details c
    UNION ALL
    SELECT 'tracer_details', 'programs', environment, [program_id], EXISTS (
        FROM programs p
        WHERE p.environment = c.environment AND p.program_id = c.program_id
    ) FROM tracer_details c
)
SELECT child_table, parent_table, environment, count(*) AS child_rows,
       count(*) FILTER (list_count(ids) < len(ids)) AS null_key_rows,
       count(*) FILTER (list_count(ids) = len(ids) AND NOT matched) AS orphan_rows,
       count(DISTINCT ids) FILTER (list_count(ids) = len(ids) AND NOT matched) AS orphan_keys
FROM children GROUP BY ALL
