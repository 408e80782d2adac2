-- uses: load_persons, load_knowledge
WITH coverage AS (
    SELECT person_id, list(DISTINCT topic) AS covered
    FROM load_knowledge
    WHERE topic IN ('Ledgerix', 'Quorvel', 'Tabulorn') AND skill_level IN ('Working', 'Advanced', 'Master')
    GROUP BY person_id
)
SELECT DISTINCT person_id, forename, surname, len(covered)::INTEGER AS covered_count,
       list_filter(['Ledgerix', 'Quorvel', 'Tabulorn'],
                   lambda skill: NOT list_contains(covered, skill))[1] AS missing_skill
FROM load_persons JOIN coverage USING (person_id)
WHERE len(covered) >= 2
