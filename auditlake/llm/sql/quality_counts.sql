-- uses: document_words, numbered_words
WITH windows AS (
    SELECT *, CASE WHEN place + 8 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM numbered_words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), judged AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS is_repeat FROM windows
), repeated AS (
    SELECT doc_id FROM judged QUALIFY bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM repeated GROUP BY doc_id) USING (doc_id)
