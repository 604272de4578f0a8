-- What each response holds under each table key of its feed.
-- uses: responses
SELECT feed, response_id, site_id, snapshot_id, fetched_at, table_name,
       json_type(document, '$.' || table_name) AS held, json_extract(document, '$.' || table_name) AS content
FROM (SELECT *, unnest(table_names) AS table_name FROM responses)
