-- uses: fetched_programs, fetched_sites, fetched_tracers
SELECT 'programs' AS table_name, program_id AS entity_id, program_name AS entity_name, is_active,
       created_at, last_updated, environment
FROM fetched_programs
UNION ALL
SELECT 'hco_details', site_id, site_name, NULL, created_at, last_updated, environment FROM fetched_sites
UNION ALL
SELECT 'tracer_details', tracer_id, tracer_name, NULL, created_at, last_updated, environment
FROM fetched_tracers
