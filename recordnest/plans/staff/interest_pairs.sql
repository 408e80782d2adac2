-- uses: persons_with_optional_interests
SELECT person_id,
       concat('(', person_id, ',',
              coalesce('Optional[[' || array_to_string(interests, ', ') || ']]', 'Optional.empty'), ')') AS line
FROM persons_with_optional_interests
