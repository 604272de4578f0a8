-- uses: sound_records
SELECT try_cast(record ->> 'observation_id' AS BIGINT) AS observation_id,
       try_cast(record ->> 'question_id' AS BIGINT) AS question_id,
       record ->> 'additional_information' AS additional_information,
       record ->> 'multiple_choices' AS multiple_choices,
       try_cast(record ->> 'numerator' AS BIGINT) AS numerator,
       try_cast(record ->> 'denominator' AS BIGINT) AS denominator,
       try_cast(record ->> 'is_not_applicable' AS BOOLEAN) AS is_not_applicable,
       record ->> 'question_response' AS question_response,
       coalesce(record ->> 'environment', 'production') AS environment,
       response_id,
       fetched_at
FROM sound_records WHERE table_name = 'observation_details'
