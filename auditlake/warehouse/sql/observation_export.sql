-- uses: current_headers
WITH distinct_answers AS (
    SELECT DISTINCT observation_id, question_id, numerator, denominator, is_not_applicable, question_response
    FROM observation_details WHERE environment = 'production'
), lists AS (
    SELECT observation_id, list(
        struct_pack(question_id, numerator, denominator, is_not_applicable, question_response)
        ORDER BY question_id NULLS FIRST, numerator NULLS FIRST, denominator NULLS FIRST,
                 is_not_applicable NULLS FIRST, question_response NULLS FIRST
    ) AS answers
    FROM distinct_answers GROUP BY observation_id
)
SELECT observation_id, site_id, tracer_id, observation_date, observation_note, coalesce(answers, []) AS answers
FROM current_headers LEFT JOIN lists USING (observation_id)
