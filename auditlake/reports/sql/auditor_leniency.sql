-- uses: placed_answers
WITH checks AS (
    SELECT site_id, question_id, observation_id, bool_or(numerator < denominator) AS failed,
           nullif(translate(trim(updated_by_email, ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS auditor
    FROM placed_answers GROUP BY ALL
), compared AS (
    SELECT own.auditor, own.failed, avg(other.failed::INT) AS expected
    FROM checks own JOIN checks other USING (site_id, question_id)
    WHERE other.auditor <> own.auditor
    GROUP BY own.auditor, own.observation_id, question_id, own.failed
)
SELECT auditor, count(*) AS checks, count(*) FILTER (failed) AS findings, sum(expected) AS expected_findings,
       findings / nullif(expected_findings, 0) AS finding_ratio
FROM compared GROUP BY auditor
