-- uses: settings, validate_staged
WITH leaves AS (
    SELECT *, unnest([
        'gcp.project_id', 'gcp.dataset_id', 'gcp.location', 'gcp.batch_size', 'gcp.timeout_seconds',
        'gcp.bigquery.dataset_retention_days', 'gcp.bigquery.partition_expiration_days',
        'gcp.bigquery.default_clustering_fields', 'gcp.bigquery.environment',
        'audit_api.cloud_functions.auth_function_url', 'audit_api.cloud_functions.summary_function_url',
        'audit_api.cloud_functions.details_function_url'
    ]) AS path
    FROM settings JOIN validate_staged USING (config_id) WHERE is_valid
)
SELECT hco_id, target, submitted_at, config_id, lag(config_id) OVER in_time AS previous_config_id, path,
       lag(document ->> ('$.' || path)) OVER in_time AS old_value, document ->> ('$.' || path) AS new_value
FROM leaves
WINDOW in_time AS (PARTITION BY hco_id, target, path ORDER BY submitted_at, config_id)
QUALIFY old_value <> new_value
