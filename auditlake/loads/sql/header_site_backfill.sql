-- uses: sound_records
WITH sightings AS (
    SELECT environment, observation_id, 1 AS rank, 'version' AS source, site_id
    FROM observation_headers WHERE site_id IS NOT NULL
    UNION
    SELECT coalesce(record ->> 'environment', 'production'), try_cast(record ->> 'observation_id' AS BIGINT),
           2, 'response', site_id
    FROM sound_records WHERE table_name = 'observation_headers'
    UNION
    SELECT environment, observation_id, 3, 'tracer', t.site_id
    FROM observation_headers JOIN tracer_details t USING (environment, tracer_id) WHERE NOT is_locked_system_tracer
), best AS (
    SELECT environment, observation_id, source, count(*) AS candidates, min(site_id) AS site_id
    FROM sightings GROUP BY environment, observation_id, rank, source
    QUALIFY rank = min(rank) OVER (PARTITION BY environment, observation_id)
), lacking AS (
    SELECT environment, observation_id, count(*) AS missing_rows
    FROM observation_headers WHERE site_id IS NULL GROUP BY ALL
)
SELECT lacking.*, source, coalesce(candidates, 0) AS candidates, CASE candidates WHEN 1 THEN site_id END AS site_id
FROM lacking LEFT JOIN best USING (environment, observation_id)
