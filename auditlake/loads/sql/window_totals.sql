-- Each window response with the rows that it adds to the two tables.
-- uses: judged_responses, sound_records
SELECT r.site_id, r.fetched_at, fault, response_id,
       count(*) FILTER (table_name = 'observation_headers') AS headers,
       count(*) FILTER (table_name = 'observation_details') AS details
FROM judged_responses r LEFT JOIN sound_records USING (feed, response_id)
WHERE feed = 'window' GROUP BY ALL
