-- uses: sound_records
SELECT try_cast(record ->> 'program_id' AS BIGINT) AS program_id,
       record ->> 'program_name' AS program_name,
       record ->> 'program_description' AS program_description,
       coalesce(try_cast(record ->> 'is_active' AS BOOLEAN), true) AS is_active,
       coalesce(try_cast(record ->> 'created_at' AS TIMESTAMPTZ), fetched_at) AS created_at,
       coalesce(try_cast(record ->> 'last_updated' AS TIMESTAMPTZ), fetched_at) AS last_updated,
       coalesce(record ->> 'environment', 'production') AS environment,
       response_id
FROM sound_records WHERE table_name = 'programs'
