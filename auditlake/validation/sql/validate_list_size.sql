-- uses: settings
SELECT config_id, 'list_size' AS rule, 'gcp.bigquery.default_clustering_fields' AS path,
       'default_clustering_fields must have 1-4 fields' AS message
FROM settings
WHERE document IS NOT NULL AND coalesce(json_array_length(document, '$.' || path), 0) NOT BETWEEN 1 AND 4
