-- uses: sound_records
SELECT try_cast(record ->> 'site_id' AS BIGINT) AS site_id,
       try_cast(record ->> 'program_id' AS BIGINT) AS program_id,
       try_cast(record ->> 'tracer_id' AS BIGINT) AS tracer_id,
       record ->> 'category_name' AS category_name,
       record ->> 'tracer_name' AS tracer_name,
       record ->> 'tracer_status' AS tracer_status,
       record ->> 'tracer_type' AS tracer_type,
       try_cast(record ->> 'is_locked_system_tracer' AS BOOLEAN) AS is_locked_system_tracer,
       record ->> 'tracer_instructions' AS tracer_instructions,
       record ->> 'updated_by_fullname' AS updated_by_fullname,
       record ->> 'updated_by_email' AS updated_by_email,
       coalesce(try_cast(record ->> 'created_at' AS TIMESTAMPTZ), fetched_at) AS created_at,
       coalesce(try_cast(record ->> 'last_updated' AS TIMESTAMPTZ), fetched_at) AS last_updated,
       coalesce(record ->> 'environment', 'production') AS environment
FROM sound_records WHERE table_name = 'tracer_details'
