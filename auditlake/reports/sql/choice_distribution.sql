WITH pieces AS (
    SELECT question_id, observation_id, unnest(string_split(multiple_choices, ',')) AS piece
    FROM observation_details
    WHERE environment = 'production' AND is_not_applicable IS NOT TRUE
      AND question_id IS NOT NULL AND observation_id IS NOT NULL
), picks AS (
    SELECT *, nullif(translate(trim(piece, ' '),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS choice,
           count(DISTINCT observation_id) OVER (PARTITION BY question_id) AS answered
    FROM pieces WHERE choice IS NOT NULL
)
SELECT question_id, choice, count(DISTINCT observation_id) AS observations, answered,
       count(DISTINCT observation_id) / answered AS share
FROM picks GROUP BY question_id, choice, answered
