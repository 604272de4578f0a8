-- uses: response_records
SELECT * EXCLUDE (record), json_type(record, '/' || field) AS kind,
       json_extract_string(record, '/' || field) AS text
FROM (SELECT *, unnest(json_keys(record)) AS field FROM response_records WHERE is_object)
