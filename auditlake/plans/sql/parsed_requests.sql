-- uses: requests
SELECT request_id, document IS NOT NULL AS is_readable,
       CASE json_type(document, '$.site_ids') WHEN 'VARCHAR' THEN document ->> 'site_ids' END AS site_ids,
       CASE json_type(document, '$.from_date') WHEN 'VARCHAR' THEN document ->> 'from_date' END AS from_date,
       CASE json_type(document, '$.thru_date') WHEN 'VARCHAR' THEN document ->> 'thru_date' END AS thru_date
FROM requests
