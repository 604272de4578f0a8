SELECT observation_id, observation_date, timezone('UTC', observation_date)::DATE AS observation_day
FROM observation_headers
