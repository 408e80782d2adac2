-- uses: load_counterparties, load_ratings
SELECT c.*, coalesce((
    SELECT list({rating_type: rating_type, grade: grade, valid_from: valid_from, valid_till: valid_till}
                ORDER BY rating_type, grade, valid_from, valid_till)
    FROM load_ratings r
    WHERE r.counterparty_id = c.counterparty_id
), []) AS ratings
FROM load_counterparties c
