-- uses: program_summary
SELECT * FROM program_summary
