-- uses: accredited_sites, licensed_enrolments
SELECT s.*, program_id, program_name, observations_found
FROM accredited_sites s JOIN licensed_enrolments e ON e.site_id = s.site_id
