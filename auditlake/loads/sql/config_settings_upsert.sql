-- uses: settings, validate_staged
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hco_id, target ORDER BY submitted_at DESC, config_id DESC) - 1 AS later
    FROM settings JOIN validate_staged USING (config_id)
), last_valid AS (
    SELECT * FROM numbered WHERE is_valid QUALIFY later = min(later) OVER (PARTITION BY hco_id, target)
)
SELECT hco_id, target, config_id, document ->> '$.gcp.project_id' AS project_id,
       document ->> '$.gcp.dataset_id' AS dataset_id, document ->> '$.gcp.bigquery.environment' AS environment,
       json_extract(document, '$.gcp.bigquery.partition_expiration_days')::INT AS partition_expiration_days,
       coalesce(later, submitted) AS rejected_since
FROM (SELECT hco_id, target, count(*) AS submitted FROM config_documents GROUP BY ALL)
LEFT JOIN last_valid USING (hco_id, target)
