-- uses: settings
SELECT config_id, 'range' AS rule, 'gcp.bigquery.partition_expiration_days' AS path,
       'partition_expiration_days must be between 1 and 365' AS message
FROM settings
WHERE document IS NOT NULL AND (
    json_type(document, '$.' || path) IN ('BIGINT', 'UBIGINT', 'BOOLEAN')
    AND try_cast(json_extract(document, '$.' || path) AS BIGINT) BETWEEN 1 AND 365
) IS NOT TRUE
