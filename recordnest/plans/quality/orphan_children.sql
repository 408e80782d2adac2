-- uses: parent_keys
WITH orphans AS (
    SELECT feed AS child_table, parent_key FROM parent_keys c
    WHERE NOT EXISTS (SELECT 1 FROM parent_keys p WHERE p.feed = c.parent_feed AND p.parent_key = c.parent_key)
    UNION ALL SELECT 'ratings', counterparty_id FROM ratings ANTI JOIN counterparties USING (counterparty_id)
    UNION ALL SELECT 'loans', counterparty_id FROM loans ANTI JOIN counterparties USING (counterparty_id)
    UNION ALL SELECT 'drawings', loan_id::VARCHAR FROM drawings ANTI JOIN loans USING (loan_id)
)
SELECT child_table, parent_key, count(*) AS row_count FROM orphans GROUP BY child_table, parent_key
