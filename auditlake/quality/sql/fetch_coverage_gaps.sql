-- uses: judged_responses
WITH windows AS (
    SELECT site_id, [
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
             THEN try_strptime(text, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END
        FOR text IN [from_date, thru_date]
    ] AS bounds
    FROM judged_responses WHERE feed = 'window' AND fault IS NULL
), site_days AS (
    SELECT DISTINCT site_id, DATE '2024-01-01' + unnest(range(29))::INT AS day
    FROM hco_details WHERE environment = 'production'
), uncovered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY site_id ORDER BY day))::INT AS stretch
    FROM site_days d
    WHERE NOT EXISTS (FROM windows w WHERE w.site_id = d.site_id AND day BETWEEN bounds[1] AND bounds[2])
)
SELECT site_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM uncovered GROUP BY site_id, stretch
