-- uses: placed_answers
WITH checks AS (
    SELECT site_id, question_id, observation_id, observation_date, bool_or(numerator < denominator) AS failed
    FROM placed_answers GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_time AS passes, row_number() OVER in_time AS nth,
           lead(observation_date) OVER in_time AS next_date
    FROM checks
    WINDOW in_time AS (PARTITION BY site_id, question_id ORDER BY observation_date, observation_id)
)
SELECT site_id, question_id, first(observation_id ORDER BY nth) AS first_observation_id,
       min(observation_date) AS opened_at, max(observation_date) AS last_failed_at,
       count(*) AS failed_checks, last(next_date ORDER BY nth) AS resolved_at
FROM numbered WHERE failed GROUP BY site_id, question_id, passes
