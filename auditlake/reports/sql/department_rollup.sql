-- uses: placed_answers
WITH paths AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth,
           [coalesce(nullif(translate(trim(level, ' '),
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '(none)')
            FOR level IN [department, department_level_2, department_level_3]] AS path
    FROM placed_answers
), totals AS (
    SELECT site_id, depth, if(depth >= 1, path[1], '') AS department,
           if(depth >= 2, path[2], '') AS department_level_2,
           if(depth >= 3, path[3], '') AS department_level_3,
           count(DISTINCT observation_id) AS observations,
           sum(numerator)::BIGINT AS met, sum(denominator)::BIGINT AS checked,
           sum(numerator) / sum(denominator) AS compliance
    FROM paths GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM totals
