-- uses: settings, validate_structure, validate_values
WITH counted AS (
    SELECT config_id, (document IS NULL)::INT AS parse,
           (SELECT count(*) FROM validate_structure v WHERE v.config_id = s.config_id) AS structure,
           (SELECT count(*) FROM validate_values v WHERE v.config_id = s.config_id) AS value
    FROM settings s
)
SELECT config_id, parse + structure + value = 0 AS is_valid,
       CASE WHEN parse > 0 THEN 'parse' WHEN structure > 0 THEN 'structure' WHEN value > 0 THEN 'value' END
           AS failed_stage,
       coalesce(nullif(parse, 0), nullif(structure, 0), value)::INT AS n_errors
FROM counted
