-- uses: current_headers
WITH versions AS (
    SELECT site_id, tracer_id, last_updated AS observation_date, max(tracer_status) AS tracer_status
    FROM tracer_details WHERE environment = 'production' GROUP BY ALL
)
SELECT site_id, tracer_id, tracer_status, count(*) AS observations,
       min(observation_date) AS earliest_observation, max(observation_date) AS latest_observation
FROM current_headers ASOF LEFT JOIN versions USING (site_id, tracer_id, observation_date)
WHERE site_id IS NOT NULL AND tracer_status IS DISTINCT FROM 'Published'
GROUP BY ALL
