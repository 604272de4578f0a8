-- uses: sound_records
WITH stored AS (
    SELECT * FROM observation_headers WHERE environment = 'production'
), fetched AS (
    SELECT try_cast(record ->> 'observation_id' AS BIGINT) AS observation_id,
           try_cast(record ->> 'last_updated' AS TIMESTAMPTZ) AS last_updated,
           timezone('UTC', fetched_at)::DATE AS fetch_day,
           row_number() OVER (ORDER BY fetched_at, response_id, position) AS arrival
    FROM sound_records
    WHERE table_name = 'observation_headers' AND coalesce(record ->> 'environment', 'production') = 'production'
), classified AS (
    SELECT fetch_day, CASE
        WHEN arrival = min(arrival) OVER (PARTITION BY observation_id)
         AND observation_id NOT IN (SELECT observation_id FROM stored) THEN 'observation'
        WHEN arrival = min(arrival) OVER (PARTITION BY observation_id, last_updated)
         AND (observation_id, last_updated) NOT IN (SELECT (observation_id, last_updated) FROM stored) THEN 'revision'
        ELSE 'repeat' END AS kind
    FROM fetched
)
SELECT fetch_day, count(*) AS header_rows, count(*) FILTER (kind = 'observation') AS new_observations,
       count(*) FILTER (kind = 'revision') AS new_revisions, count(*) FILTER (kind = 'repeat') AS repeats
FROM classified GROUP BY fetch_day
