WITH answers AS (
    SELECT *, observation_id IS NULL OR question_id IS NULL AS missing_id,
           CASE WHEN missing_id THEN 'missing_id' WHEN is_not_applicable THEN NULL
                WHEN (numerator IS NULL) <> (denominator IS NULL) THEN 'half_score'
                WHEN denominator <= 0 THEN 'bad_denominator'
                WHEN numerator < 0 OR numerator > denominator THEN 'out_of_range' END AS rule
    FROM observation_details WHERE environment = 'production'
)
SELECT observation_id, question_id, rule, count(*) AS n_rows FROM answers WHERE rule IS NOT NULL GROUP BY ALL
UNION ALL
SELECT observation_id, question_id, 'conflict', count(*) FROM answers WHERE NOT missing_id
GROUP BY observation_id, question_id HAVING count(DISTINCT (numerator, denominator, is_not_applicable)) > 1
