-- Every cell of the six stored tables, as text.
SELECT 'programs' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM programs)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'hco_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM hco_details)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'tracer_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM tracer_details)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'observation_summary' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM observation_summary)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'observation_headers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM observation_headers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'observation_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM observation_details)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
