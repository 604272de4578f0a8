-- uses: production_enrolments
SELECT * FROM production_enrolments WHERE has_active_license
