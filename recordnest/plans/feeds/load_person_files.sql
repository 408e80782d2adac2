-- uses: load_persons, load_knowledge, load_interests
SELECT 'person_lines' AS feed, * FROM load_persons
UNION ALL BY NAME SELECT 'knowledge_lines' AS feed, * FROM load_knowledge
UNION ALL BY NAME SELECT 'interest_lines' AS feed, * FROM load_interests
