-- uses: scorable_answers
SELECT DISTINCT * FROM scorable_answers
