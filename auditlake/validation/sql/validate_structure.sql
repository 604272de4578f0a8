-- uses: settings
WITH wanted AS (
    SELECT config_id, document, unnest([
        {path: 'gcp', expected: 'dict'},
        {path: 'gcp.project_id', expected: 'str'},
        {path: 'gcp.dataset_id', expected: 'str'},
        {path: 'gcp.location', expected: 'str'},
        {path: 'gcp.batch_size', expected: 'int'},
        {path: 'gcp.timeout_seconds', expected: 'int'},
        {path: 'gcp.bigquery', expected: 'dict'},
        {path: 'gcp.bigquery.dataset_retention_days', expected: 'int'},
        {path: 'gcp.bigquery.partition_expiration_days', expected: 'int'},
        {path: 'gcp.bigquery.default_clustering_fields', expected: 'list'},
        {path: 'gcp.bigquery.environment', expected: 'str'},
        {path: 'audit_api', expected: 'dict'},
        {path: 'audit_api.cloud_functions', expected: 'dict'},
        {path: 'audit_api.cloud_functions.auth_function_url', expected: 'str'},
        {path: 'audit_api.cloud_functions.summary_function_url', expected: 'str'},
        {path: 'audit_api.cloud_functions.details_function_url', expected: 'str'}
    ], recursive := true)
    FROM settings
), seen AS (
    SELECT *, MAP {'NULL': 'NoneType', 'BOOLEAN': 'bool', 'BIGINT': 'int', 'UBIGINT': 'int',
                   'DOUBLE': 'float', 'VARCHAR': 'str', 'ARRAY': 'list', 'OBJECT': 'dict'}
              [json_type(document, '$.' || path)] AS actual
    FROM wanted WHERE json_type(document, regexp_replace('$.' || path, '\.\w+$', '')) = 'OBJECT'
)
SELECT config_id, 'missing' AS rule, path, 'Missing required key: ' || path AS message
FROM seen WHERE actual IS NULL
UNION ALL
SELECT config_id, 'type', path,
       'Invalid type for ' || path || ': expected ' || expected || if(expected = 'dict', '', ', got ' || actual)
FROM seen WHERE actual <> expected AND NOT (actual = 'bool' AND expected = 'int')
