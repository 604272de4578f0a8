WITH numbered AS (
    SELECT *, count(*) FILTER (http_status < 400) OVER in_time AS successes,
           row_number() OVER in_time AS nth, lead(fetched_at) OVER in_time AS next_fetch
    FROM window_responses
    WINDOW in_time AS (PARTITION BY site_id ORDER BY fetched_at, response_id)
)
SELECT site_id, first(response_id ORDER BY nth) AS first_response_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS failures, last(next_fetch ORDER BY nth) AS recovered_at
FROM numbered WHERE http_status IS NULL OR http_status >= 400
GROUP BY site_id, successes HAVING count(*) >= 2
