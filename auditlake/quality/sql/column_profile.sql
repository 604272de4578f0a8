-- uses: declared_columns, stored_cells
SELECT table_name, column_name, count(copies) AS n_rows, count(copies) - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values, coalesce(max(copies), 0) AS top_value_rows,
       CASE data_type WHEN 'string' THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_rows,
       CASE data_type WHEN 'string' THEN max(length(cell))::INT END AS max_length
FROM declared_columns
LEFT JOIN (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM stored_cells
) USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
