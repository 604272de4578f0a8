-- uses: licensed_enrolments, accredited_sites, active_tracers, recent_observations
SELECT e.site_id, e.program_id, count(DISTINCT t.tracer_id) AS active_tracers,
       count(DISTINCT h.tracer_id) AS tracers_used, count(DISTINCT observation_id) AS recent_observations,
       max(observation_date) AS latest_observation
FROM licensed_enrolments e
LEFT JOIN active_tracers t ON t.site_id = e.site_id AND t.program_id = e.program_id
LEFT JOIN recent_observations h ON h.site_id = t.site_id AND h.tracer_id = t.tracer_id
WHERE e.program_id IS NOT NULL AND e.site_id IN (SELECT site_id FROM accredited_sites)
GROUP BY ALL
