-- uses: validate_required, judged_snapshots, fetched_summary
WITH answers AS (
    SELECT timezone('UTC', started_at)::DATE AS day, snapshot_id, fault,
           (SELECT count(*) FROM fetched_summary f WHERE f.snapshot_id = s.snapshot_id) AS records
    FROM judged_snapshots s QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY day)
), served AS (
    SELECT request_id, received_at, snapshot_id, coalesce(message, IF(snapshot_id IS NULL, 'http', fault)) AS reason,
           CASE WHEN reason IS NULL THEN records END AS loaded
    FROM load_requests LEFT JOIN validate_required USING (request_id)
    LEFT JOIN answers ON message IS NULL AND day = timezone('UTC', received_at)::DATE
    WHERE feed = 'summary'
)
SELECT request_id, snapshot_id, IF(reason IS NULL, 200, 500) AS status_code,
       'Observation summary processing failed: ' || reason AS error, coalesce(loaded, 0) AS rows_loaded,
       coalesce(last_value(loaded IGNORE NULLS) OVER (ORDER BY received_at, request_id),
                (SELECT count(*) FROM observation_summary)) AS table_rows
FROM served
