-- uses: table_keys
SELECT * EXCLUDE (held, content), json_extract(content, '$[' || position || ']') AS record,
       json_type(content, '$[' || position || ']') = 'OBJECT' AS is_object
FROM (
    SELECT *, unnest(range(json_array_length(content)::BIGINT))::INT AS position
    FROM table_keys WHERE held = 'ARRAY'
)
