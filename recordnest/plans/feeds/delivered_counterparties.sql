-- uses: split_lines
SELECT tokens[1] AS counterparty_id, tokens[2] AS counterparty_name, tokens[3] AS counterparty_type, received_at
FROM split_lines
WHERE feed = 'counterparty_lines' AND reason IS NULL
