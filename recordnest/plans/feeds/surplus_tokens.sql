-- uses: split_lines
WITH numbered AS (
    SELECT feed, needed, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INTEGER AS position FROM split_lines
)
SELECT feed, position, token, count(*) AS line_count
FROM numbered
WHERE position > needed
GROUP BY ALL
