-- uses: effective_ratings
WITH steps AS (
    SELECT *, valid_from - max(valid_till) OVER (PARTITION BY counterparty_id, rating_type, grade ORDER BY valid_from
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS step
    FROM effective_ratings
), numbered AS (
    SELECT *,
           count(*) FILTER (step > 1) OVER (PARTITION BY counterparty_id, rating_type, grade ORDER BY valid_from) AS spell
    FROM steps
)
SELECT counterparty_id, rating_type, grade,
       min(valid_from) AS spell_from, max(valid_till) AS spell_till, count(*) AS rating_count
FROM numbered
GROUP BY counterparty_id, rating_type, grade, spell
