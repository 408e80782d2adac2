-- uses: delivered_ratings
SELECT file_name, received_at, counterparty_id, rating_type, grade, valid_from, valid_till FROM delivered_ratings
