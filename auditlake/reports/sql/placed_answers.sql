-- The scored answers with their current header, where it names a site.
-- uses: scored_answers, current_headers
SELECT * FROM scored_answers JOIN current_headers USING (observation_id) WHERE site_id IS NOT NULL
