SELECT observation_id, question_id, numerator, denominator FROM observation_details
WHERE environment = 'production' AND observation_id IS NOT NULL AND question_id IS NOT NULL
  AND is_not_applicable IS NOT TRUE AND denominator > 0 AND numerator BETWEEN 0 AND denominator
