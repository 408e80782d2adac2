-- uses: keyed_person_tokens, split_lines
SELECT p.*, (
    SELECT string_agg(i.tokens[2], ', ' ORDER BY i.tokens[2])
    FROM split_lines i
    WHERE i.feed = 'interest_lines' AND i.tokens[1] = p.person_key
) AS interests
FROM keyed_person_tokens p
