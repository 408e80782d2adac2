-- uses: xml_safe_lines
SELECT c.tokens[1] AS id, c.tokens[2] AS name, c.tokens[3] AS type,
       r.tokens[3] AS grade, r.tokens[2] AS rating_type, r.tokens[4] AS valid_from, r.tokens[5] AS valid_to
FROM xml_safe_lines c LEFT JOIN xml_safe_lines r ON r.feed = 'rating_lines' AND r.tokens[1] = c.tokens[1]
WHERE c.feed = 'counterparty_lines'
