-- uses: effective_ratings
WITH moves AS (
    SELECT rating_type, grade AS from_grade,
           lead(grade) OVER (PARTITION BY counterparty_id, rating_type ORDER BY valid_from) AS to_grade
    FROM effective_ratings
)
SELECT rating_type, from_grade, to_grade, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY rating_type, from_grade) AS share
FROM moves
WHERE to_grade IS NOT NULL
GROUP BY rating_type, from_grade, to_grade
