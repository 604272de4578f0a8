-- uses: declared_columns, stored_cells
SELECT table_name, column_name, position, data_type, is_required, count(cell) AS filled_rows
FROM declared_columns LEFT JOIN stored_cells USING (table_name, column_name) GROUP BY ALL
