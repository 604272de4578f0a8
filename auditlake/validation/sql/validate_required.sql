-- uses: requests
WITH keyed AS (
    SELECT *, coalesce(json_keys(document), []) AS present,
           [name FOR name IN ['auth_headers', 'site_ids', 'from_date', 'thru_date']
            IF NOT list_contains(present, name)] AS absent
    FROM requests
)
SELECT request_id, 'required' AS rule, if(present = [], '', absent[1]) AS path,
       if(present = [], 'Missing request data', 'Missing required field: ' || absent[1]) AS message
FROM keyed WHERE feed = 'window' AND absent <> []
UNION ALL
SELECT request_id, 'required', 'auth_headers', 'Missing required authentication headers'
FROM keyed WHERE feed = 'summary' AND absent[1] = 'auth_headers'
