-- uses: judged_responses
SELECT feed, timezone('UTC', fetched_at)::DATE AS fetch_day, count(*) AS responses,
       count(*) FILTER (fault IS NULL) AS sound_responses,
       count(*) FILTER (fault = 'http') AS http_faults, count(*) FILTER (fault = 'parse') AS parse_faults,
       count(*) FILTER (fault = 'shape') AS shape_faults, count(*) FILTER (fault = 'record') AS record_faults,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM judged_responses GROUP BY ALL
