-- The columns of the six stored tables, and which of them a record must fill.
SELECT table_name, column_name, ordinal_position::INT AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type,
       list_contains(must_be_given || defaulted, column_name) AS is_required,
       list_contains(defaulted, column_name) AS has_default
FROM information_schema.columns
JOIN (VALUES
    ('programs', ['program_id', 'program_name'],
     ['is_active', 'created_at', 'last_updated', 'environment']),
    ('hco_details', ['hco_id', 'site_id', 'site_name'], ['created_at', 'last_updated', 'environment']),
    ('tracer_details',
     ['site_id', 'program_id', 'tracer_id', 'category_name', 'tracer_name', 'tracer_status',
      'tracer_type', 'is_locked_system_tracer', 'updated_by_fullname', 'updated_by_email'],
     ['created_at', 'last_updated', 'environment']),
    ('observation_summary', [], ['environment']),
    ('observation_headers',
     ['tracer_id', 'observation_id', 'observation_title', 'observation_date', 'last_updated'],
     ['environment']),
    ('observation_details', [], ['environment'])
) AS rules(table_name, must_be_given, defaulted) USING (table_name)
