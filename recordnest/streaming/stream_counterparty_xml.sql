-- uses: line_fragments
SELECT id, rating_count, xml
FROM line_fragments
WHERE NOT as_of_month
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, tokens[2] DESC, tokens[3] DESC) = 1
