-- uses: load_interests
SELECT person_id, list(topic ORDER BY topic) AS interests FROM load_interests GROUP BY person_id
