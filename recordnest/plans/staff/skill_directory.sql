-- uses: load_persons, load_knowledge
SELECT topic AS skill, skill_level, count(*) AS person_count,
       '[' || string_agg(person_id::VARCHAR, ', ' ORDER BY person_id) || ']' AS person_ids
FROM (SELECT DISTINCT * FROM load_knowledge SEMI JOIN load_persons USING (person_id))
GROUP BY topic, skill_level
