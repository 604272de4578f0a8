WITH headers AS (
    SELECT *, timezone('UTC', observation_date)::DATE AS observation_day,
           timezone('UTC', (observation_day + 8)::TIMESTAMP) AS closed_at
    FROM observation_headers WHERE environment = 'production' AND site_id IS NOT NULL
), reached AS (
    SELECT max(last_updated) FROM headers WHERE last_updated <= TIMESTAMPTZ '2024-01-30 12:00:00+00'
)
SELECT site_id, observation_day, closed_at,
       count(DISTINCT observation_id) FILTER (last_updated < closed_at AND closed_at <= (FROM reached)) AS observations,
       count(*) FILTER (last_updated >= closed_at) AS late_headers
FROM headers
GROUP BY site_id, observation_day, closed_at
HAVING late_headers > 0 OR closed_at <= (FROM reached)
