-- uses: current_headers, scored_answers
SELECT observation_id, site_id, tracer_id, observation_date,
       count(question_id) AS scored_answers, count(*) FILTER (numerator < denominator) AS findings,
       coalesce(sum(numerator), 0)::BIGINT AS met, coalesce(sum(denominator), 0)::BIGINT AS checked,
       sum(numerator) / sum(denominator) AS compliance
FROM current_headers LEFT JOIN scored_answers USING (observation_id)
GROUP BY ALL
