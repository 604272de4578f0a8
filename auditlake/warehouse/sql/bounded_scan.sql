SELECT * FROM observation_headers
WHERE observation_date >= TIMESTAMPTZ '2023-12-15 06:00:00+00'
  AND observation_date < TIMESTAMPTZ '2024-01-15 18:00:00+00'
