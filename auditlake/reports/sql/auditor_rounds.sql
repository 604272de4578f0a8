-- uses: current_headers
WITH made AS (
    SELECT *, nullif(translate(trim(updated_by_email, ' '),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS auditor
    FROM current_headers WHERE site_id IS NOT NULL AND auditor IS NOT NULL
), paused AS (
    SELECT *, epoch_us(observation_date) - lag(epoch_us(observation_date))
              OVER (PARTITION BY auditor, site_id ORDER BY observation_date) > 3600000000 AS after_pause
    FROM made
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
              OVER (PARTITION BY auditor, site_id ORDER BY observation_date) AS pauses
    FROM paused
)
SELECT auditor, site_id, min(observation_date) AS round_start, max(observation_date) AS round_end,
       count(*) AS observations, count(DISTINCT tracer_id) AS tracers
FROM numbered GROUP BY auditor, site_id, pauses
