-- The parent key that each valid line bears, and the feed of its parents.
-- uses: split_lines
SELECT feed, tokens,
       CASE WHEN feed IN ('counterparty_lines', 'rating_lines')
            THEN 'counterparty_lines' ELSE 'person_lines' END AS parent_feed,
       CASE WHEN parent_feed = 'person_lines'
            THEN try_cast(tokens[1] AS INTEGER)::VARCHAR ELSE tokens[1] END AS parent_key
FROM split_lines
WHERE reason IS NULL
