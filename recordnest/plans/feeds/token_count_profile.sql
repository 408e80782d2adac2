-- uses: split_lines
SELECT feed, len(tokens)::INTEGER AS token_count, count(*) AS line_count FROM split_lines GROUP BY ALL
