-- uses: placed_answers
WITH weeks AS (
    SELECT site_id, date_trunc('week', timezone('UTC', observation_date))::DATE AS week_start,
           sum(numerator) AS met, sum(denominator) AS checked
    FROM placed_answers GROUP BY ALL
)
SELECT w.site_id, w.week_start, w.checked::BIGINT AS checked, w.met / w.checked AS compliance,
       sum(b.checked)::BIGINT AS baseline_checked, sum(b.met) / sum(b.checked) AS baseline_compliance
FROM weeks w JOIN weeks b ON b.site_id = w.site_id AND w.week_start - b.week_start BETWEEN 7 AND 28
GROUP BY w.site_id, w.week_start, w.met, w.checked
HAVING w.checked >= 20 AND sum(b.checked) >= 20
   AND 100 * (sum(b.met) * w.checked - w.met * sum(b.checked)) >= 15 * w.checked * sum(b.checked)
