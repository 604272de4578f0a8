-- The latest production row of each site; nulls sort last, so they lose a tie.
SELECT * FROM hco_details
WHERE environment = 'production'
QUALIFY row_number() OVER (
    PARTITION BY site_id
    ORDER BY last_updated DESC, hco_id DESC, site_name DESC, zip DESC, state DESC, city DESC,
             address DESC, organization_type DESC, accreditation_status DESC, created_at DESC
) = 1
