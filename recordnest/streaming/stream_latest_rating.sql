-- uses: dated_ratings
SELECT counterparty_id, rating_type, grade, first_day AS valid_from, received_at
FROM dated_ratings
WHERE counterparty_id IS NOT NULL AND rating_type IS NOT NULL AND grade IS NOT NULL AND first_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY counterparty_id, rating_type ORDER BY first_day DESC, received_at DESC, grade DESC) = 1
