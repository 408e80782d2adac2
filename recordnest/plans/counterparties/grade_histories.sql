SELECT counterparty_id, count(*) AS grade_count,
       '[' || string_agg(coalesce(grade, 'null'), ', '
                         ORDER BY valid_from NULLS FIRST, rating_type NULLS FIRST, grade NULLS FIRST) || ']' AS grades
FROM ratings
WHERE counterparty_id IS NOT NULL
GROUP BY counterparty_id
