-- uses: program_sightings
SELECT program_id, program_name,
       count(DISTINCT site_id) AS total_sites, count(DISTINCT observation_id) AS total_observations,
       min(observation_date) AS earliest_observation, max(observation_date) AS latest_observation
FROM program_sightings GROUP BY ALL
