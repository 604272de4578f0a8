-- uses: fetched_details
SELECT * FROM observation_details
UNION ALL
SELECT * EXCLUDE (response_id, fetched_at) FROM fetched_details
