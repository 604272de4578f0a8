-- uses: validate_required, judged_responses
WITH last_attempts AS (
    SELECT * FROM judged_responses WHERE feed = 'window'
    QUALIFY row_number() OVER (PARTITION BY request_id, site_id ORDER BY fetched_at DESC, response_id DESC) = 1
), reasons AS (
    SELECT request_id, coalesce(message, CASE count(response_id) WHEN 0 THEN 'no response' END,
                                first(fault ORDER BY site_id) FILTER (fault IS NOT NULL)) AS reason
    FROM load_requests r LEFT JOIN validate_required USING (request_id) LEFT JOIN last_attempts USING (request_id)
    WHERE r.feed = 'window' GROUP BY request_id, message
)
SELECT request_id, reason IS NULL AS success, reason,
       coalesce('{"success":false,"error":"Observation details processing failed: ' || reason || '"}',
                '{"success":true}') AS reply
FROM reasons
