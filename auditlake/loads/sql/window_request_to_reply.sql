-- uses: validate_required, source_window, judged_responses, sound_records
WITH records AS (
    SELECT response_id, count(*) FILTER (table_name = 'observation_headers') AS headers,
           count(*) FILTER (table_name = 'observation_details') AS details
    FROM sound_records WHERE feed = 'window' GROUP BY response_id
), calls AS (
    SELECT request_id, site_id, CASE WHEN ok THEN fault ELSE 'http' END AS fault, headers, details
    FROM source_window
    LEFT JOIN (SELECT response_id, fault FROM judged_responses WHERE feed = 'window') USING (response_id)
    LEFT JOIN records USING (response_id)
), served AS (
    SELECT request_id, count(site_id) AS calls, sum(headers) AS headers, sum(details) AS details,
           coalesce(message, CASE count(site_id) WHEN 0 THEN 'no response' END,
                    first(fault ORDER BY site_id) FILTER (fault IS NOT NULL)) AS reason
    FROM load_requests LEFT JOIN validate_required USING (request_id) LEFT JOIN calls USING (request_id)
    WHERE feed = 'window' GROUP BY request_id, message
)
SELECT request_id, IF(reason IS NULL, 200, 500) AS status_code,
       'Observation details processing failed: ' || reason AS error, calls,
       IF(reason IS NULL, coalesce(headers, 0), 0)::BIGINT AS header_rows,
       IF(reason IS NULL, coalesce(details, 0), 0)::BIGINT AS detail_rows
FROM served
