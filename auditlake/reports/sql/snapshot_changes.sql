-- uses: judged_snapshots, fetched_summary
WITH steps AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_snapshot_id
    FROM judged_snapshots WHERE fault IS NULL QUALIFY previous_snapshot_id IS NOT NULL
), enrolments AS (
    SELECT snapshot_id AS seen_in, site_id, program_id, bool_or(has_active_license IS TRUE) AS licensed
    FROM fetched_summary WHERE site_id IS NOT NULL AND program_id IS NOT NULL GROUP BY ALL
)
SELECT snapshot_id, previous_snapshot_id, site_id, program_id,
       CASE WHEN earlier.licensed IS NULL THEN 'added' WHEN later.licensed IS NULL THEN 'removed'
            WHEN later.licensed THEN 'license_gained' ELSE 'license_lost' END AS change,
       earlier.licensed AS was_licensed, later.licensed AS is_licensed
FROM (FROM steps JOIN enrolments ON seen_in = previous_snapshot_id) earlier
FULL JOIN (FROM steps JOIN enrolments ON seen_in = snapshot_id) later
    USING (snapshot_id, previous_snapshot_id, site_id, program_id)
WHERE earlier.licensed IS DISTINCT FROM later.licensed
