-- Every line of the five feeds with its tokens and, if it is bad, the reason.
WITH lines AS (
    SELECT 'counterparty_lines' AS feed, ';' AS separator, 3 AS needed, * FROM counterparty_lines
    UNION ALL SELECT 'rating_lines', ';', 5, * FROM rating_lines
    UNION ALL SELECT 'person_lines', ',', 3, * FROM person_lines
    UNION ALL SELECT 'knowledge_lines', ',', 3, * FROM knowledge_lines
    UNION ALL SELECT 'interest_lines', ',', 2, * FROM interest_lines
), split AS (
    SELECT *,
           CASE WHEN raw_line <> '' AND rtrim(raw_line, separator) = '' THEN []
                ELSE string_split(rtrim(raw_line, separator), separator) END AS tokens
    FROM lines
)
SELECT feed, file_name, received_at, raw_line, tokens, needed,
       CASE WHEN len(tokens) < needed THEN 'too_few_tokens'
            WHEN separator = ';' THEN NULL
            WHEN NOT regexp_full_match(tokens[1], '[+-]?[0-9]+') THEN 'not_an_integer'
            WHEN try_cast(tokens[1] AS INTEGER) IS NULL THEN 'out_of_range' END AS reason
FROM split
