SELECT table_name, first_key, count(*) AS n_rows,
       min(second_key) AS min_second_key, max(second_key) AS max_second_key
FROM (
    SELECT 'hco_details' AS table_name, site_id AS first_key, hco_id AS second_key FROM hco_details
    UNION ALL SELECT 'programs', program_id, NULL FROM programs
    UNION ALL SELECT 'tracer_details', site_id, program_id FROM tracer_details
    UNION ALL SELECT 'observation_headers', site_id, observation_id FROM observation_headers
)
GROUP BY ALL
