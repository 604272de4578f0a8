-- The latest production row of each checklist at a site; nulls sort last, so they lose a tie.
SELECT * FROM tracer_details
WHERE environment = 'production'
QUALIFY row_number() OVER (
    PARTITION BY site_id, tracer_id
    ORDER BY last_updated DESC, program_id DESC, category_name DESC, tracer_name DESC,
             tracer_status DESC, tracer_type DESC, is_locked_system_tracer DESC,
             tracer_instructions DESC, updated_by_fullname DESC, updated_by_email DESC,
             created_at DESC
) = 1
