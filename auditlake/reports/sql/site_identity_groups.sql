WITH RECURSIVE versions AS (
    SELECT site_id, hco_id,
           [nullif(translate(trim(text, ' '),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            FOR text IN [site_name, address, zip]] AS texts
    FROM hco_details WHERE environment = 'production'
), links AS (
    SELECT DISTINCT a.site_id, b.site_id AS other FROM versions a JOIN versions b
      ON a.hco_id = b.hco_id AND a.texts[1] = b.texts[1]
      OR a.texts[2] = b.texts[2] AND left(a.texts[3], 5) = left(b.texts[3], 5)
), reached AS (
    SELECT site_id, site_id AS other FROM versions
    UNION
    SELECT reached.site_id, links.other FROM reached JOIN links ON links.site_id = reached.other
)
SELECT site_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY site_id
