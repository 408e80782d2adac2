-- uses: split_lines
SELECT try_cast(tokens[1] AS INTEGER) AS person_id, tokens[2] AS forename, tokens[3] AS surname
FROM split_lines
WHERE feed = 'person_lines' AND reason IS NULL
