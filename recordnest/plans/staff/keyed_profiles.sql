-- uses: person_profile_table
SELECT id AS key, profile AS value FROM person_profile_table profile
