-- uses: untyped_join
SELECT 'person' AS section, person_key, format('({},[{}])', person_key, array_to_string(tokens, ', ')) AS line
FROM untyped_join
UNION ALL
SELECT 'joined', person_key,
       format('({},([{}],{}))', person_key, array_to_string(tokens, ', '),
              coalesce('Optional[[' || interests || ']]', 'Optional.empty'))
FROM untyped_join
