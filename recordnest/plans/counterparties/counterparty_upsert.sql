-- uses: delivered_counterparties
WITH winners AS (
    SELECT *
    FROM (SELECT * FROM delivered_counterparties UNION ALL BY NAME SELECT * FROM counterparties)
    QUALIFY row_number() OVER (
        PARTITION BY counterparty_id
        ORDER BY received_at DESC NULLS LAST, counterparty_name DESC NULLS LAST, counterparty_type DESC NULLS LAST) = 1
)
SELECT counterparty_id, counterparty_name, counterparty_type,
       CASE WHEN counterparty_id NOT IN (SELECT counterparty_id FROM counterparties) THEN 'insert'
            WHEN received_at IS NULL OR EXISTS (
                SELECT 1 FROM counterparties c
                WHERE c.counterparty_id = w.counterparty_id AND c.counterparty_name = w.counterparty_name
                  AND c.counterparty_type = w.counterparty_type) THEN 'keep'
            ELSE 'update' END AS action
FROM winners w
