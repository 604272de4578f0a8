-- The responses of all feeds. The document is null unless a good answer holds a JSON object.
-- DuckDB's parser also takes trailing commas, NaN and Infinity, which are not JSON.
SELECT *, CASE
    WHEN http_status < 400 AND json_valid(body)
     AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[]}]|(?i)nan|inf')
    THEN CASE json_type(body) WHEN 'OBJECT' THEN body::JSON END
    END AS document
FROM (
    SELECT 'window' AS feed, ['observation_headers', 'observation_details'] AS table_names, *
    FROM window_responses
    UNION ALL BY NAME
    SELECT 'summary' AS feed, ['observation_summary'] AS table_names, * FROM summary_responses
    UNION ALL BY NAME
    SELECT 'master' AS feed, ['programs', 'hco_details', 'tracer_details'] AS table_names, *
    FROM master_responses
)
