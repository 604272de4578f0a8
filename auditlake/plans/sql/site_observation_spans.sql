SELECT site_id, min(observation_date) AS earliest_observation, max(observation_date) AS latest_observation
FROM observation_headers WHERE environment = 'production' AND site_id IS NOT NULL GROUP BY ALL
