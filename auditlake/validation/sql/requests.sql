-- DuckDB's parser also takes trailing commas, NaN and Infinity, which are not JSON.
SELECT *, CASE
    WHEN json_valid(body)
     AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[]}]|(?i)nan|inf')
    THEN CASE json_type(body) WHEN 'OBJECT' THEN body::JSON END
    END AS document
FROM load_requests
