WITH folded AS (
    SELECT counterparty_id, count(*) AS total, count(*) FILTER (grade = 'DF') AS defaults,
           string_agg(DISTINCT rating_type, ', ' ORDER BY rating_type) AS names
    FROM ratings
    GROUP BY counterparty_id
)
SELECT counterparty_id, counterparty_name, coalesce(total, 0) AS rating_count,
       coalesce(defaults, 0) AS default_count, concat('[', names, ']') AS agencies
FROM counterparties LEFT JOIN folded USING (counterparty_id)
