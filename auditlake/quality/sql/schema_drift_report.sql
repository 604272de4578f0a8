-- uses: record_fields, declared_columns
SELECT f.table_name, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT')
            THEN lower(kind) ELSE 'number' END AS json_type,
       count(*) AS records, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, column_name IS NOT NULL AS is_declared
FROM record_fields f LEFT JOIN declared_columns c ON c.table_name = f.table_name AND column_name = field
GROUP BY ALL
