-- uses: judged_responses
SELECT snapshot_id, min(fetched_at) AS started_at,
       first(fault ORDER BY response_id) FILTER (fault IS NOT NULL) AS fault
FROM judged_responses WHERE feed = 'summary' GROUP BY snapshot_id
