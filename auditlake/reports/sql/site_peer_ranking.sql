-- uses: placed_answers, current_sites
SELECT *, count(*) OVER peer_group AS peers,
       rank() OVER (PARTITION BY organization_type ORDER BY compliance DESC) AS peer_rank,
       median(compliance) OVER peer_group AS peer_median
FROM (
    SELECT site_id, organization_type, sum(denominator)::BIGINT AS checked,
           sum(numerator) / sum(denominator) AS compliance
    FROM placed_answers JOIN current_sites USING (site_id) GROUP BY ALL
)
WINDOW peer_group AS (PARTITION BY organization_type)
