-- uses: production_enrolments, current_sites
SELECT site_id, program_id, e.site_name AS reported_name, s.site_name AS registered_name
FROM production_enrolments e JOIN current_sites s USING (site_id)
