-- uses: persons_with_optional_interests
SELECT * REPLACE (concat('[', array_to_string(interests, ', '), ']') AS interests) FROM persons_with_optional_interests
