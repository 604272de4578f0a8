-- uses: judged_responses
SELECT site_id, from_date, thru_date, count(*) AS attempts,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       last(fault ORDER BY fetched_at, response_id) AS last_fault,
       last(http_status ORDER BY fetched_at, response_id) AS last_http_status
FROM judged_responses WHERE feed = 'window'
GROUP BY site_id, from_date, thru_date HAVING count(fault) = count(*)
