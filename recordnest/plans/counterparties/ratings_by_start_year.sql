-- uses: load_ratings
SELECT counterparty_id, year(try_cast(valid_from AS DATE))::INTEGER AS start_year,
       list({rating_type: rating_type, grade: grade, valid_from: valid_from, valid_till: valid_till}
            ORDER BY rating_type, grade, valid_from, valid_till) AS ratings
FROM load_ratings
WHERE length(valid_from) = 10 AND try_cast(valid_from AS DATE)::VARCHAR = valid_from
GROUP BY counterparty_id, start_year
