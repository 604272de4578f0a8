-- uses: partition_by_day
SELECT observation_day, n_rows AS rows_before, observation_day < DATE '2023-11-01' AS expired,
       if(expired, 0, n_rows) AS rows_after
FROM partition_by_day
