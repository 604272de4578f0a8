SELECT tracer_id, count(DISTINCT site_id) AS total_sites, count(DISTINCT observation_id) AS total_observations
FROM observation_headers WHERE environment = 'production' GROUP BY ALL
