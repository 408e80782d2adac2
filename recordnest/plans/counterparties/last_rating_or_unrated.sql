WITH last_ratings AS (
    SELECT * FROM ratings
    QUALIFY row_number() OVER (
        PARTITION BY counterparty_id
        ORDER BY received_at DESC, valid_from DESC NULLS LAST, valid_till DESC NULLS LAST,
                 rating_type DESC NULLS LAST, grade DESC NULLS LAST) = 1
)
SELECT counterparty_id, rating_type, grade, valid_from, valid_till, false AS is_default
FROM counterparties JOIN last_ratings USING (counterparty_id)
UNION ALL
SELECT counterparty_id, 'none', 'unrated', '', '', true
FROM counterparties ANTI JOIN last_ratings USING (counterparty_id)
