-- uses: dated_ratings
WITH lists AS (
    SELECT counterparty_id,
           list(concat_ws(';', valid_from, rating_type, grade) ORDER BY valid_from DESC, rating_type, grade) AS items
    FROM (SELECT DISTINCT counterparty_id, valid_from, rating_type, grade
          FROM dated_ratings WHERE first_day IS NOT NULL)
    WHERE rating_type IS NOT NULL AND grade IS NOT NULL
    GROUP BY counterparty_id
)
SELECT counterparty_id, coalesce(len(items), 0) AS total_count,
       concat('[', array_to_string(items[1:3], ', '), ']') AS latest
FROM (SELECT DISTINCT counterparty_id FROM counterparties) LEFT JOIN lists USING (counterparty_id)
