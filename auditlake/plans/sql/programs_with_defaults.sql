-- uses: fetched_programs
SELECT * FROM fetched_programs
