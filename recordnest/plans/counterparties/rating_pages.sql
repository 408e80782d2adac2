WITH numbered AS (
    SELECT counterparty_id,
           concat_ws(';', coalesce(valid_from, 'null'), coalesce(valid_till, 'null'),
                     coalesce(rating_type, 'null'), coalesce(grade, 'null')) AS item,
           row_number() OVER (
               PARTITION BY counterparty_id
               ORDER BY valid_from NULLS FIRST, valid_till NULLS FIRST, rating_type NULLS FIRST, grade NULLS FIRST
           ) - 1 AS number
    FROM ratings
)
SELECT counterparty_id, coalesce(number // 100 + 1, 1)::INTEGER AS page,
       (count(*) OVER (PARTITION BY counterparty_id))::INTEGER AS page_count,
       count(item)::INTEGER AS rating_count, concat('[', string_agg(item, ', ' ORDER BY number), ']') AS ratings
FROM (SELECT DISTINCT counterparty_id FROM counterparties) LEFT JOIN numbered USING (counterparty_id)
GROUP BY counterparty_id, page
