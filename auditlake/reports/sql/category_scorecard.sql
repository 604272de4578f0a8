-- uses: placed_answers, current_tracers, current_sites
WITH own AS (
    SELECT hco_id, category_name, count(DISTINCT site_id) AS sites,
           sum(numerator)::BIGINT AS met, sum(denominator)::BIGINT AS checked,
           sum(numerator) / sum(denominator) AS compliance
    FROM placed_answers JOIN current_tracers USING (site_id, tracer_id) JOIN current_sites USING (site_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(o.met) / sum(o.checked) FROM own o
    WHERE o.category_name = own.category_name AND o.hco_id <> own.hco_id
) AS others_compliance
FROM own
