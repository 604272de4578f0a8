-- uses: production_enrolments
WITH pairs AS (
    SELECT site_id, program_id, max(observations_found) AS reported,
           min(updated_from) AS updated_from, max(updated_thru) AS updated_thru
    FROM production_enrolments WHERE site_id IS NOT NULL AND program_id IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT site_id, program_id, reported, (
        SELECT count(DISTINCT observation_id)
        FROM observation_headers h JOIN tracer_details t USING (environment, site_id, tracer_id)
        WHERE environment = 'production' AND h.site_id = pairs.site_id AND t.program_id = pairs.program_id
          AND (h.last_updated < updated_from OR h.last_updated > updated_thru) IS NOT TRUE
    ) AS loaded
    FROM pairs
)
SELECT *, loaded - reported AS difference,
       CASE WHEN reported IS NULL THEN 'unreported' WHEN loaded = reported THEN 'match'
            WHEN loaded < reported THEN 'missing' ELSE 'extra' END AS status
FROM counted
