SELECT timezone('UTC', observation_date)::DATE AS observation_day, count(*) AS n_rows,
       count(DISTINCT observation_id) AS n_observations,
       min(observation_date) AS first_observation, max(observation_date) AS last_observation
FROM observation_headers GROUP BY ALL
