-- uses: finding_episodes, current_sites
WITH episodes AS (
    SELECT organization_type, TIMESTAMPTZ '2024-01-30 12:00:00+00' AS clock, resolved_at <= clock AS is_resolved,
           (epoch_us(least(resolved_at, clock)) - epoch_us(opened_at)) // 604800000000 + 1 AS week
    FROM finding_episodes JOIN current_sites USING (site_id) WHERE opened_at <= clock
), weeks AS (
    SELECT organization_type, week, (
        SELECT count(*) FROM episodes longer
        WHERE longer.organization_type IS NOT DISTINCT FROM e.organization_type AND longer.week >= e.week
    ) AS open_at_start, count(*) FILTER (is_resolved) AS resolved
    FROM episodes e GROUP BY organization_type, week
)
SELECT *, product(1 - resolved / open_at_start) OVER (PARTITION BY organization_type ORDER BY week) AS still_open
FROM weeks
