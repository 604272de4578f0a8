SELECT table_name, environment, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_rows, max(copies) AS max_copies
FROM (
    SELECT 'observation_headers' AS table_name, *, count(*) AS copies FROM observation_headers GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'observation_details' AS table_name, *, count(*) AS copies FROM observation_details GROUP BY ALL
)
GROUP BY ALL
