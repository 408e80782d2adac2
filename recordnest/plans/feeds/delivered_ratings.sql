-- uses: split_lines
SELECT tokens[1] AS counterparty_id, tokens[2] AS rating_type, tokens[3] AS grade,
       tokens[4] AS valid_from, tokens[5] AS valid_till, received_at, file_name
FROM split_lines
WHERE feed = 'rating_lines' AND reason IS NULL
