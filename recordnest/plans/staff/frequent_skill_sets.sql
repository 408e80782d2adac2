-- Grows the frequent sets that each id holds by one later skill at a time.
-- uses: load_knowledge
WITH RECURSIVE held AS (
    SELECT DISTINCT person_id, topic FROM load_knowledge WHERE topic <> ''
), holders AS (
    SELECT DISTINCT person_id, []::VARCHAR[] AS members FROM held
    UNION ALL
    SELECT person_id, list_append(members, topic)
    FROM holders JOIN held USING (person_id)
    WHERE len(members) < 4 AND topic > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, topic)
            >= greatest(3, (SELECT count(DISTINCT person_id) FROM held) / 500)
)
SELECT array_to_string(members, ',') AS skills, len(members)::INTEGER AS set_size, count(*) AS person_count
FROM holders
WHERE len(members) >= 2
GROUP BY members
