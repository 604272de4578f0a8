-- uses: response_records, judged_responses
SELECT * FROM response_records
SEMI JOIN (FROM judged_responses WHERE fault IS NULL) USING (feed, response_id)
