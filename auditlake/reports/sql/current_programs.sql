-- The latest production row of each program; nulls sort last, so they lose a tie.
SELECT * FROM programs
WHERE environment = 'production'
QUALIFY row_number() OVER (
    PARTITION BY program_id
    ORDER BY last_updated DESC, program_name DESC, program_description DESC, is_active DESC,
             created_at DESC
) = 1
