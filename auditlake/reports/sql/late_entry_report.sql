WITH first_entries AS (
    SELECT *, (epoch_us(last_updated) - epoch_us(observation_date)) / 3600000000 AS lag
    FROM observation_headers WHERE environment = 'production' AND site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, observation_id ORDER BY last_updated, observation_date) = 1
)
SELECT site_id, date_trunc('month', timezone('UTC', observation_date))::DATE AS month,
       count(*) AS observations, count(*) FILTER (lag > 168) AS entered_late,
       count(*) FILTER (lag < 0) AS entered_early,
       median(lag) AS median_lag_hours, max(lag) AS max_lag_hours
FROM first_entries GROUP BY ALL
