-- uses: fetched_sites
SELECT * FROM hco_details UNION ALL SELECT * FROM fetched_sites
