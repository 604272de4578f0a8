-- uses: validate_required, judged_snapshots
WITH reasons AS (
    SELECT request_id, coalesce(message, CASE count(snapshot_id) WHEN 0 THEN 'no response' END,
                                last(fault ORDER BY snapshot_id)) AS reason
    FROM load_requests LEFT JOIN validate_required USING (request_id)
    LEFT JOIN judged_snapshots ON timezone('UTC', started_at)::DATE = timezone('UTC', received_at)::DATE
    WHERE feed = 'summary' GROUP BY request_id, message
)
SELECT request_id, reason IS NULL AS success, reason,
       coalesce('{"success":false,"error":"Observation summary processing failed: ' || reason || '"}',
                '{"success":true}') AS reply
FROM reasons
