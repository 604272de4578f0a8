-- uses: fetched_details
SELECT * FROM observation_details ANTI JOIN fetched_details USING (environment, observation_id)
UNION ALL
SELECT DISTINCT * EXCLUDE (response_id, fetched_at) FROM fetched_details WHERE observation_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY environment, observation_id ORDER BY fetched_at DESC, response_id DESC) = 1
