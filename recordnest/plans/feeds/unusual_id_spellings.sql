-- uses: split_lines
WITH ids AS (
    SELECT feed, tokens[1] AS spelling,
           CASE WHEN regexp_full_match(tokens[1], '[+-]?[0-9]+') THEN try_cast(tokens[1] AS INTEGER) END AS person_id
    FROM split_lines
    WHERE feed IN ('person_lines', 'knowledge_lines', 'interest_lines')
)
SELECT feed, spelling, person_id, count(*) AS line_count
FROM ids
WHERE spelling IS DISTINCT FROM person_id::VARCHAR
GROUP BY ALL
