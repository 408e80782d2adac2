-- uses: split_lines
SELECT try_cast(tokens[1] AS INTEGER) AS person_id, tokens[2] AS topic
FROM split_lines
WHERE feed = 'interest_lines' AND reason IS NULL
