-- uses: fetched_summary
SELECT * EXCLUDE (snapshot_id) FROM fetched_summary
