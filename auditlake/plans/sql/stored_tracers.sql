SELECT * FROM tracer_details
