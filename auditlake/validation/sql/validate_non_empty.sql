-- uses: settings
SELECT config_id, 'non_empty' AS rule, string_agg(setting, ', ' ORDER BY nth) AS path,
       'Missing required variables: ' || string_agg(label, ', ' ORDER BY nth) AS message
FROM (
    SELECT *, unnest([1, 2, 3]) AS nth, unnest(['Project ID', 'Dataset ID', 'Environment']) AS label,
           unnest(['gcp.project_id', 'gcp.dataset_id', 'gcp.bigquery.environment']) AS setting
    FROM settings
)
WHERE coalesce(json_extract(document, '$.' || setting)::VARCHAR, 'null')
      IN ('null', '""', '0', '0.0', '-0.0', 'false', '[]', '{}')
GROUP BY config_id
