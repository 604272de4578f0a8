-- uses: requests
WITH calls AS (
    SELECT request_id, timezone('UTC', received_at)::DATE AS day FROM requests
    WHERE feed = 'summary' AND json_exists(document, '$.auth_headers')
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY received_at DESC, request_id DESC) = 1
), last_snapshots AS (
    SELECT snapshot_id, timezone('UTC', min(fetched_at))::DATE AS day FROM summary_responses GROUP BY snapshot_id
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY day)
)
SELECT request_id, snapshot_id, hco_id, response_id, http_status, (http_status < 400) IS TRUE AS ok,
       CASE WHEN http_status < 400 THEN body END AS body
FROM calls LEFT JOIN last_snapshots USING (day) LEFT JOIN summary_responses USING (snapshot_id)
