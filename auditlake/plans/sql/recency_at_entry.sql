SELECT observation_id, observation_date, last_updated - INTERVAL 168 HOUR AS report_start,
       observation_date >= report_start AS was_shown
FROM observation_headers WHERE environment = 'production'
