SELECT site_id, accreditation_status, program_id, has_active_license
FROM hco_details JOIN observation_summary USING (environment, site_id) WHERE environment = 'production'
