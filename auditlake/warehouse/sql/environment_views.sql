WITH shown AS (
    SELECT 'active_tracers' AS report, environment FROM tracer_details WHERE tracer_status = 'Published'
    UNION ALL
    SELECT 'recent_observations', environment FROM observation_headers
    WHERE observation_date >= TIMESTAMPTZ '2024-01-23 12:00:00+00'
    UNION ALL
    SELECT 'accredited_organizations', environment
    FROM hco_details JOIN observation_summary USING (environment, site_id)
    WHERE accreditation_status = 'Accredited' AND has_active_license
    UNION ALL
    SELECT 'program_summary', environment FROM programs GROUP BY environment, program_id, program_name
), published AS (
    SELECT unnest(['active_tracers', 'recent_observations', 'accredited_organizations', 'program_summary'])
               AS report, environment
    FROM (VALUES ('production'), ('development'), ('testing')) AS environments(environment)
)
SELECT 'vw_' || report || '_' || environment AS view_name, environment, count(shown.report) AS n_rows
FROM published LEFT JOIN shown USING (report, environment) GROUP BY 1, 2
