-- uses: split_lines
WITH ids AS (
    SELECT feed, tokens[1] AS person_key, try_cast(tokens[1] AS INTEGER) AS person_id
    FROM split_lines
    WHERE reason IS NULL
)
SELECT p.person_key, p.person_id,
       count(*) FILTER (i.person_key = p.person_key) AS text_matches, count(*) AS number_matches
FROM (SELECT DISTINCT * FROM ids WHERE feed = 'person_lines') p
JOIN ids i ON i.feed = 'interest_lines' AND i.person_id = p.person_id
GROUP BY p.person_key, p.person_id
HAVING text_matches <> number_matches
