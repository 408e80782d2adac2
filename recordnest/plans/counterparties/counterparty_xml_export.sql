-- uses: line_fragments
SELECT id, rating_count, xml FROM line_fragments WHERE NOT as_of_month
