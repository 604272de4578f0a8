-- uses: production_enrolments
SELECT DISTINCT program_id, p.program_name, site_id
FROM programs p LEFT JOIN (FROM production_enrolments WHERE site_id IS NOT NULL) USING (program_id)
WHERE p.environment = 'production'
