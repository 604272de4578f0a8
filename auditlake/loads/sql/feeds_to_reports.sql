-- uses: summary_snapshot_refresh, window_load_headers
SELECT program_id, program_name,
       count(DISTINCT site_id) AS total_sites, count(DISTINCT observation_id) AS total_observations,
       min(observation_date) AS earliest_observation, max(observation_date) AS latest_observation
FROM (FROM programs WHERE environment = 'production')
LEFT JOIN (
    SELECT program_id, site_id FROM summary_snapshot_refresh WHERE environment = 'production'
) USING (program_id)
LEFT JOIN (FROM window_load_headers WHERE environment = 'production') USING (site_id)
GROUP BY ALL
