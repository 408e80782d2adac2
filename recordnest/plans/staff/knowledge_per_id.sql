-- uses: load_knowledge
SELECT person_id,
       list({person_id: person_id, topic: topic, skill_level: skill_level} ORDER BY topic, skill_level) AS knowledge
FROM load_knowledge
GROUP BY person_id
