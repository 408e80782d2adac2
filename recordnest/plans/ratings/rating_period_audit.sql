-- uses: effective_ratings
WITH covered AS (
    SELECT *, max(valid_till) OVER (PARTITION BY counterparty_id, rating_type ORDER BY valid_from
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_till
    FROM effective_ratings
)
SELECT counterparty_id, rating_type, valid_from, covered_till,
       CASE WHEN valid_from > covered_till THEN 'gap' ELSE 'overlap' END AS finding,
       CASE WHEN valid_from > covered_till THEN valid_from - covered_till - 1
            ELSE least(valid_till, covered_till) - valid_from + 1 END::INTEGER AS days
FROM covered
WHERE valid_from - covered_till <> 1
