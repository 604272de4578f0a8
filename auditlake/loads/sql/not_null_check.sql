SELECT column_name, total_rows - filled AS null_rows, total_rows,
       bool_and(filled = total_rows) OVER () AS write_accepted
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM observation_headers)
UNPIVOT (filled FOR column_name IN (
    tracer_id, observation_id, observation_title, total_completed_observations,
    observation_status, department, observation_date, last_updated, updated_by_fullname,
    updated_by_email, environment
))
