-- uses: current_tracers
SELECT t.site_id, t.tracer_id, program_id, tracer_name, max(observation_date) AS last_used_at,
       (DATE '2024-01-30' - timezone('UTC', max(observation_date))::DATE)::INT AS idle_days
FROM current_tracers t
LEFT JOIN observation_headers h
  ON h.site_id = t.site_id AND h.tracer_id = t.tracer_id AND h.environment = 'production'
 AND observation_date <= TIMESTAMPTZ '2024-01-30 12:00:00+00'
WHERE tracer_status = 'Published'
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (observation_date >= TIMESTAMPTZ '2023-12-31 12:00:00+00') = 0
