-- uses: line_fragments
SELECT delivery_month, id, rating_count, xml FROM line_fragments WHERE as_of_month
