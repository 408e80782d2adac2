-- uses: split_lines
SELECT feed, file_name, raw_line, len(tokens)::INTEGER AS token_count, reason
FROM split_lines
WHERE reason IS NOT NULL
