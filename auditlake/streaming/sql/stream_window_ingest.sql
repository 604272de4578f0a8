-- uses: window_totals
SELECT site_id, count(*) AS responses, count(fault) AS refused_responses,
       sum(headers)::BIGINT AS header_rows, sum(details)::BIGINT AS detail_rows,
       max(fetched_at) FILTER (fault IS NULL) AS last_loaded_at
FROM window_totals GROUP BY ALL
