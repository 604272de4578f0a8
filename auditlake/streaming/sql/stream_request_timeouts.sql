SELECT q.request_id, received_at, count(response_id) AS failed_attempts
FROM load_requests q
LEFT JOIN window_responses r
  ON r.request_id = q.request_id AND fetched_at BETWEEN received_at AND received_at + INTERVAL 15 MINUTE
WHERE feed = 'window'
GROUP BY q.request_id, received_at HAVING count(*) FILTER (http_status < 400) = 0
