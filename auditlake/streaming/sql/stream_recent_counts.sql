SELECT site_id, timezone('UTC', first_day::TIMESTAMP) AS window_start,
       timezone('UTC', (first_day + 7)::TIMESTAMP) AS window_end,
       count(DISTINCT observation_id) AS observations, max(observation_date) AS latest_observation
FROM (
    SELECT *, timezone('UTC', observation_date)::DATE - unnest(range(7))::INT AS first_day
    FROM observation_headers WHERE environment = 'production' AND site_id IS NOT NULL
)
GROUP BY ALL
