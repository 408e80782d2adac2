-- uses: load_persons
SELECT person_id AS id, forename, surname,
       []::STRUCT(name VARCHAR, level VARCHAR)[] AS knowledge, []::VARCHAR[] AS interests
FROM load_persons
