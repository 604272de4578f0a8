-- uses: settings
SELECT config_id, 'enum' AS rule, 'gcp.bigquery.environment' AS path,
       'environment must be one of: production, development, testing' AS message
FROM settings
WHERE document IS NOT NULL
  AND coalesce(json_extract_string(document, '$.' || path), '') NOT IN ('production', 'development', 'testing')
