-- uses: fetched_headers
SELECT * FROM observation_headers UNION ALL SELECT * FROM fetched_headers
