-- uses: delivered_counterparties
SELECT counterparty_id, counterparty_name, counterparty_type FROM delivered_counterparties
