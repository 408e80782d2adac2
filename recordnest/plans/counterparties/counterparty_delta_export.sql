-- uses: line_fragments, escaped_lines
SELECT id, xml
FROM line_fragments
WHERE NOT as_of_month AND id IN (
    SELECT id FROM escaped_lines
    WHERE feed IN ('counterparty_lines', 'rating_lines') AND received_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
)
