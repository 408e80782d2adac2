-- uses: load_counterparties, load_ratings
WITH lists AS (
    SELECT counterparty_id,
           list({type: rating_type, grade: grade, valid_from: valid_from, valid_till: valid_till}
                ORDER BY rating_type, grade, valid_from, valid_till) AS items,
           string_agg(rating_type || grade || valid_from || valid_till) AS all_text
    FROM load_ratings
    GROUP BY counterparty_id
)
SELECT counterparty_id AS id, counterparty_name AS name, counterparty_type AS type, coalesce(items, []) AS ratings
FROM load_counterparties LEFT JOIN lists USING (counterparty_id)
WHERE NOT regexp_matches(concat(counterparty_id, counterparty_name, counterparty_type, all_text),
                         '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
