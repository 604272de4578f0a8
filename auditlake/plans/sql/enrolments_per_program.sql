-- uses: production_enrolments
SELECT program_id, program_name, count(*) AS n_rows FROM production_enrolments GROUP BY ALL
