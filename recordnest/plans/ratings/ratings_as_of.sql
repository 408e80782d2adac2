-- uses: effective_ratings
SELECT counterparty_id, rating_type, grade, valid_from, valid_till
FROM effective_ratings
WHERE DATE '2024-06-30' BETWEEN valid_from AND valid_till
QUALIFY row_number() OVER (PARTITION BY counterparty_id, rating_type ORDER BY valid_from DESC) = 1
