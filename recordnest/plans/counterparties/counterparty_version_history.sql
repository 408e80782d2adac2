-- uses: delivered_counterparties
WITH deliveries AS (
    SELECT * FROM delivered_counterparties
    QUALIFY row_number() OVER (
        PARTITION BY counterparty_id, received_at ORDER BY counterparty_name DESC, counterparty_type DESC) = 1
), openings AS (
    SELECT * FROM deliveries
    QUALIFY [counterparty_name, counterparty_type] IS DISTINCT FROM
            lag([counterparty_name, counterparty_type]) OVER (PARTITION BY counterparty_id ORDER BY received_at)
)
SELECT counterparty_id, (row_number() OVER by_time)::INTEGER AS version, counterparty_name, counterparty_type,
       received_at AS known_from, lead(received_at) OVER by_time AS known_until
FROM openings
WINDOW by_time AS (PARTITION BY counterparty_id ORDER BY received_at)
