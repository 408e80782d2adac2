-- uses: load_persons, knowledge_per_id, interests_per_id
SELECT person_id AS id, forename, surname,
       coalesce(list_transform(knowledge, lambda item: {name: item.topic, level: item.skill_level}), []) AS knowledge,
       coalesce(interests, []) AS interests
FROM load_persons LEFT JOIN knowledge_per_id USING (person_id) LEFT JOIN interests_per_id USING (person_id)
