-- uses: responses, table_keys, record_faults
SELECT * EXCLUDE (document, table_names), CASE
    WHEN http_status IS NULL OR http_status >= 400 THEN 'http'
    WHEN document IS NULL THEN 'parse'
    WHEN EXISTS (
        FROM table_keys k
        WHERE k.feed = r.feed AND k.response_id = r.response_id
          AND (held NOT IN ('ARRAY', 'NULL') OR k.feed = 'summary' AND held IS DISTINCT FROM 'ARRAY')
    ) THEN 'shape'
    WHEN EXISTS (FROM record_faults f WHERE f.feed = r.feed AND f.response_id = r.response_id)
        THEN 'record'
    END AS fault
FROM responses r
