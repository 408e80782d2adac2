-- uses: load_ratings
SELECT concat_ws(';', counterparty_id, rating_type, grade, valid_from, valid_till) AS line FROM load_ratings
