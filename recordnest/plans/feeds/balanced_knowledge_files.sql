-- uses: load_knowledge
SELECT concat_ws(',', person_id, topic, skill_level) AS line FROM load_knowledge
