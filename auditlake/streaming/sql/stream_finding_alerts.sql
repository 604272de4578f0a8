SELECT DISTINCT site_id, tracer_id, observation_id, question_id
FROM observation_headers JOIN observation_details USING (environment, observation_id)
WHERE environment = 'production' AND site_id IS NOT NULL AND question_id IS NOT NULL
  AND is_not_applicable IS NOT TRUE AND numerator >= 0 AND numerator < denominator
