-- uses: sites_after_append
WITH versions AS (
    SELECT site_id, last_updated AS valid_from, max(accreditation_status) AS accreditation_status
    FROM sites_after_append WHERE environment = 'production' GROUP BY ALL
), changes AS (
    SELECT * FROM versions
    WINDOW in_time AS (PARTITION BY site_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1
         OR accreditation_status IS DISTINCT FROM lag(accreditation_status) OVER in_time
), periods AS (
    SELECT site_id, accreditation_status, valid_from,
           lead(valid_from) OVER (PARTITION BY site_id ORDER BY valid_from) AS valid_to
    FROM changes
)
SELECT *, (
    SELECT count(DISTINCT observation_id) FROM observation_headers h
    WHERE environment = 'production' AND h.site_id = periods.site_id
      AND observation_date >= valid_from AND (valid_to IS NULL OR observation_date < valid_to)
) AS n_observations
FROM periods
