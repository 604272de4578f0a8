-- uses: window_totals
SELECT timezone('UTC', fetched_at)::DATE AS fetch_day,
       count(*) AS responses, count(fault) AS refused_responses,
       sum(headers)::BIGINT AS header_rows, sum(details)::BIGINT AS detail_rows
FROM window_totals GROUP BY ALL
