SELECT * FROM tracer_details WHERE environment = 'production' AND tracer_status = 'Published'
