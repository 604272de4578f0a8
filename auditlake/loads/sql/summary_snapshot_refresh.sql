-- uses: judged_snapshots, fetched_summary
SELECT * EXCLUDE (response_id, snapshot_id) FROM fetched_summary
WHERE snapshot_id = (SELECT max(snapshot_id) FROM judged_snapshots WHERE fault IS NULL)
UNION ALL
SELECT * FROM observation_summary WHERE NOT EXISTS (FROM judged_snapshots WHERE fault IS NULL)
