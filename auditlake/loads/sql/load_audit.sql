-- uses: sound_records, judged_responses, judged_snapshots
SELECT feed, response_id AS run_id, table_name, count(*) AS rows_loaded, true AS success,
       NULL::VARCHAR AS error
FROM sound_records WHERE feed = 'window' GROUP BY feed, response_id, table_name
UNION ALL
SELECT feed, response_id, '', 0, false, fault FROM judged_responses WHERE feed = 'window' AND fault IS NOT NULL
UNION ALL
SELECT 'summary', snapshot_id, 'observation_summary', count(position), true, NULL
FROM judged_snapshots LEFT JOIN sound_records USING (snapshot_id) WHERE fault IS NULL GROUP BY snapshot_id
UNION ALL
SELECT 'summary', snapshot_id, '', 0, false, fault FROM judged_snapshots WHERE fault IS NOT NULL
