-- uses: column_profile
SELECT table_name, count(*)::INT AS n_columns, max(n_rows) AS n_rows FROM column_profile GROUP BY ALL
