-- uses: requests, parsed_requests
WITH entries AS (
    SELECT request_id, from_date, thru_date, trim(unnest(string_split(site_ids, ',')), ' ') AS entry
    FROM parsed_requests JOIN requests USING (request_id)
    WHERE feed = 'window' AND json_exists(document, '$.auth_headers')
      AND from_date IS NOT NULL AND thru_date IS NOT NULL
), calls AS (
    SELECT DISTINCT request_id, entry::BIGINT AS site_id, from_date, thru_date
    FROM entries WHERE regexp_full_match(entry, '[0-9]{1,18}')
), answers AS (
    SELECT * FROM window_responses
    QUALIFY row_number() OVER (PARTITION BY request_id, site_id ORDER BY fetched_at, response_id) = 1
)
SELECT calls.*, response_id, http_status, (http_status < 400) IS TRUE AS ok,
       CASE WHEN http_status < 400 THEN body END AS body
FROM calls LEFT JOIN answers USING (request_id, site_id)
