-- uses: program_sites
SELECT site_id, program_id, program_name, observation_id, observation_date
FROM program_sites LEFT JOIN (FROM observation_headers WHERE environment = 'production') USING (site_id)
