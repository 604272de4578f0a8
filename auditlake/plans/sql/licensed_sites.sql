-- uses: accredited_sites, licensed_enrolments
SELECT * FROM accredited_sites WHERE site_id IN (SELECT site_id FROM licensed_enrolments)
