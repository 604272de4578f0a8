-- uses: placed_answers
WITH months AS (
    SELECT program_id, date_trunc('month', timezone('UTC', observation_date))::DATE AS month,
           count(DISTINCT site_id) AS sites, count(DISTINCT observation_id) AS observations,
           sum(numerator)::BIGINT AS met, sum(denominator)::BIGINT AS checked,
           sum(numerator) / sum(denominator) AS compliance
    FROM placed_answers
    JOIN (
        SELECT DISTINCT site_id, tracer_id, program_id FROM tracer_details WHERE environment = 'production'
    ) USING (site_id, tracer_id)
    GROUP BY ALL
)
SELECT m.*, p.compliance AS previous_compliance
FROM months m LEFT JOIN months p ON p.program_id = m.program_id AND p.month + INTERVAL 1 MONTH = m.month
