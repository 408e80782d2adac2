-- uses: delivered_ratings
WITH candidates AS (
    SELECT *, true AS is_delivered FROM delivered_ratings
    UNION ALL BY NAME
    SELECT *, false AS is_delivered FROM ratings
    WHERE counterparty_id IS NOT NULL AND rating_type IS NOT NULL AND valid_from IS NOT NULL
)
SELECT counterparty_id, rating_type, valid_from, grade, valid_till,
       CASE WHEN NOT is_delivered THEN 'stored'
            WHEN bool_and(is_delivered) OVER same_key THEN 'inserted' ELSE 'replaced' END AS origin
FROM candidates
WINDOW same_key AS (PARTITION BY counterparty_id, rating_type, valid_from)
QUALIFY row_number() OVER (
    same_key ORDER BY is_delivered DESC, received_at DESC, grade DESC NULLS LAST, valid_till DESC NULLS LAST) = 1
