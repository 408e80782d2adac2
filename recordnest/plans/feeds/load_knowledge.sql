-- uses: split_lines
SELECT try_cast(tokens[1] AS INTEGER) AS person_id, tokens[2] AS topic, tokens[3] AS skill_level
FROM split_lines
WHERE feed = 'knowledge_lines' AND reason IS NULL
