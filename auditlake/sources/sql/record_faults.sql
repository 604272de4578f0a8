-- uses: response_records, record_fields, declared_columns
SELECT feed, response_id, table_name, position, '' AS field, 'not_object' AS fault
FROM response_records WHERE NOT is_object
UNION ALL
SELECT feed, response_id, f.table_name, f.position, field,
       CASE WHEN column_name IS NULL THEN 'unknown_field' ELSE 'bad_value' END
FROM record_fields f LEFT JOIN declared_columns c ON c.table_name = f.table_name AND column_name = field
WHERE column_name IS NULL OR kind <> 'NULL' AND NOT CASE data_type
    WHEN 'string' THEN kind = 'VARCHAR'
    WHEN 'boolean' THEN kind = 'BOOLEAN'
    WHEN 'bigint' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
    ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
         AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL END
UNION ALL
SELECT feed, response_id, table_name, r.position, column_name, 'missing_value'
FROM response_records r JOIN declared_columns USING (table_name)
WHERE is_object AND is_required
  AND coalesce(json_type(record, '$.' || column_name) = 'NULL', NOT has_default)
