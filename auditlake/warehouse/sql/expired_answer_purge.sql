SELECT environment, CASE WHEN expired THEN 'purged' WHEN NOT expired THEN 'kept' ELSE 'no_header' END AS outcome,
       count(*) AS rows_before, count(DISTINCT observation_id) AS n_observations,
       count(*) FILTER (expired IS NOT TRUE) AS rows_after
FROM observation_details
LEFT JOIN (
    SELECT environment, observation_id,
           bool_and(observation_date < TIMESTAMPTZ '2023-11-01 00:00:00+00') AS expired
    FROM observation_headers GROUP BY ALL
) USING (environment, observation_id)
GROUP BY ALL
