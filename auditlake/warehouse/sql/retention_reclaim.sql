-- uses: expired_answer_purge
SELECT *, rows_after AS rows_in_files FROM (
    SELECT 'observation_headers' AS table_name, environment, count(*) AS rows_before,
           count(*) FILTER (observation_date >= TIMESTAMPTZ '2023-11-01 00:00:00+00') AS rows_after
    FROM observation_headers GROUP BY environment
    UNION ALL
    SELECT 'observation_details', environment, sum(rows_before)::BIGINT, sum(rows_after)::BIGINT
    FROM expired_answer_purge GROUP BY environment
    UNION ALL
    SELECT 'observation_summary', environment, count(*), count(*) FROM observation_summary GROUP BY environment
)
