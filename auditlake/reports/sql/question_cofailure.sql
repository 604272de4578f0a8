-- uses: scored_answers
WITH checks AS (
    SELECT observation_id, question_id, bool_or(numerator < denominator) AS failed
    FROM scored_answers GROUP BY ALL
), pairs AS (
    SELECT a.question_id AS question_a, b.question_id AS question_b, count(*) AS both_scored,
           count(*) FILTER (a.failed) AS a_failed, count(*) FILTER (b.failed) AS b_failed,
           count(*) FILTER (a.failed AND b.failed) AS both_failed
    FROM checks a JOIN checks b ON a.observation_id = b.observation_id AND a.question_id < b.question_id
    GROUP BY ALL
)
SELECT *, both_failed * both_scored / (a_failed * b_failed) AS lift FROM pairs WHERE both_failed >= 3
