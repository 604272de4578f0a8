SELECT * FROM hco_details WHERE environment = 'production' AND accreditation_status = 'Accredited'
