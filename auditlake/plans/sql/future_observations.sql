SELECT observation_id, site_id, observation_date, TIMESTAMPTZ '2024-01-30 12:00:00+00' AS checked_at
FROM observation_headers WHERE environment = 'production' AND observation_date > checked_at
