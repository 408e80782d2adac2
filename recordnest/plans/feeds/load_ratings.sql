-- uses: delivered_ratings
SELECT counterparty_id, rating_type, grade, valid_from, valid_till FROM delivered_ratings
