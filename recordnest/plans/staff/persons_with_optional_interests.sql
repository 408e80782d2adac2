-- uses: load_persons, interests_per_id
SELECT * FROM load_persons LEFT JOIN interests_per_id USING (person_id)
