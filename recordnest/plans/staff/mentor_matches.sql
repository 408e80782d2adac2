-- uses: load_persons, load_knowledge, load_interests
WITH learners AS (
    SELECT person_id, topic FROM load_interests SEMI JOIN load_persons USING (person_id)
    EXCEPT
    SELECT person_id, topic FROM load_knowledge
), mentors AS (
    SELECT topic, list(DISTINCT person_id ORDER BY person_id) AS ids
    FROM load_knowledge SEMI JOIN load_persons USING (person_id)
    WHERE skill_level = 'Master'
    GROUP BY topic
)
SELECT topic, person_id, coalesce(len(ids), 0) AS mentor_count,
       ids[(row_number() OVER (PARTITION BY topic ORDER BY person_id) - 1) % len(ids) + 1] AS mentor_id
FROM learners LEFT JOIN mentors USING (topic)
