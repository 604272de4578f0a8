-- uses: scored_answers, current_headers, current_tracers, current_programs, current_sites
SELECT a.*, observation_date, site_id, tracer_id, department, category_name, program_id, program_name,
       hco_id, state
FROM scored_answers a
JOIN current_headers USING (observation_id)
LEFT JOIN current_tracers USING (site_id, tracer_id)
LEFT JOIN current_programs USING (program_id)
LEFT JOIN current_sites USING (site_id)
