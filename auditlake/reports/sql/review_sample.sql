-- uses: current_headers
SELECT site_id,
       (row_number() OVER (PARTITION BY site_id ORDER BY sha256('review-1:' || observation_id)))::INT AS draw,
       observation_id, observation_date, count(*) OVER (PARTITION BY site_id) AS population,
       population / least(population, 5) AS weight
FROM current_headers WHERE site_id IS NOT NULL
QUALIFY draw <= 5
