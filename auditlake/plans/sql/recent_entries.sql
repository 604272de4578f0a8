SELECT * FROM observation_headers
WHERE environment = 'production' AND last_updated >= TIMESTAMPTZ '2024-01-23 12:00:00+00'
