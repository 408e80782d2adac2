-- Follows each grade forwards; the chance that reaches default stays there.
-- uses: rating_transitions
WITH RECURSIVE moves AS (
    SELECT rating_type, from_grade, to_grade, share FROM rating_transitions WHERE from_grade <> 'DF'
), spread AS (
    SELECT DISTINCT rating_type, from_grade AS grade, 0 AS reviews, from_grade AS reached, 1::DOUBLE AS chance
    FROM moves
    UNION ALL
    SELECT s.rating_type, s.grade, s.reviews + 1, coalesce(m.to_grade, s.reached), sum(s.chance * coalesce(m.share, 1))
    FROM spread s LEFT JOIN moves m ON m.rating_type = s.rating_type AND m.from_grade = s.reached
    WHERE s.reviews < 20
    GROUP BY ALL
)
SELECT rating_type, grade, reviews, coalesce(sum(chance) FILTER (reached = 'DF'), 0) AS probability
FROM spread
WHERE reviews > 0
GROUP BY rating_type, grade, reviews
