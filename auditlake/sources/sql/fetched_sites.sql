-- uses: sound_records
SELECT try_cast(record ->> 'hco_id' AS BIGINT) AS hco_id,
       try_cast(record ->> 'site_id' AS BIGINT) AS site_id,
       record ->> 'site_name' AS site_name,
       record ->> 'zip' AS zip,
       record ->> 'state' AS state,
       record ->> 'city' AS city,
       record ->> 'address' AS address,
       record ->> 'organization_type' AS organization_type,
       record ->> 'accreditation_status' AS accreditation_status,
       coalesce(try_cast(record ->> 'created_at' AS TIMESTAMPTZ), fetched_at) AS created_at,
       coalesce(try_cast(record ->> 'last_updated' AS TIMESTAMPTZ), fetched_at) AS last_updated,
       coalesce(record ->> 'environment', 'production') AS environment
FROM sound_records WHERE table_name = 'hco_details'
