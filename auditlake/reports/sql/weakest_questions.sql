-- uses: placed_answers
WITH questions AS (
    SELECT site_id, question_id, count(*) AS scored_answers,
           sum(numerator)::BIGINT AS met, sum(denominator)::BIGINT AS checked,
           sum(numerator) / sum(denominator) AS compliance
    FROM placed_answers GROUP BY ALL
)
SELECT site_id,
       (row_number() OVER (PARTITION BY site_id ORDER BY compliance, checked DESC, question_id))::INT
           AS position,
       * EXCLUDE (site_id)
FROM questions WHERE scored_answers >= 5 AND met < checked
QUALIFY position <= 5
