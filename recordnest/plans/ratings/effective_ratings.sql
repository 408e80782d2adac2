-- uses: dated_ratings
SELECT counterparty_id, rating_type, grade, first_day AS valid_from, last_day AS valid_till,
       list_position(['P1', 'P2', 'P3', 'S1', 'S2', 'S3', 'W1', 'W2', 'W3', 'DF'], grade) AS notch
FROM dated_ratings
WHERE counterparty_id IS NOT NULL AND rating_type IS NOT NULL AND notch IS NOT NULL AND first_day <= last_day
QUALIFY row_number() OVER (
    PARTITION BY counterparty_id, rating_type, first_day ORDER BY received_at DESC, notch DESC, last_day DESC) = 1
