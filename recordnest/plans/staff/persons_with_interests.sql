-- uses: persons_with_optional_interests
SELECT * REPLACE (coalesce(interests, []) AS interests) FROM persons_with_optional_interests
