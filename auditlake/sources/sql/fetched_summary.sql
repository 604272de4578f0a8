-- uses: sound_records
SELECT try_cast(record ->> 'site_id' AS BIGINT) AS site_id,
       try_cast(record ->> 'hco_id' AS BIGINT) AS hco_id,
       try_cast(record ->> 'program_id' AS BIGINT) AS program_id,
       record ->> 'site_name' AS site_name,
       record ->> 'program_name' AS program_name,
       try_cast(record ->> 'has_active_license' AS BOOLEAN) AS has_active_license,
       try_cast(record ->> 'observations_found' AS BIGINT) AS observations_found,
       try_cast(record ->> 'updated_from' AS TIMESTAMPTZ) AS updated_from,
       try_cast(record ->> 'updated_thru' AS TIMESTAMPTZ) AS updated_thru,
       coalesce(record ->> 'environment', 'production') AS environment,
       response_id,
       snapshot_id
FROM sound_records WHERE table_name = 'observation_summary'
