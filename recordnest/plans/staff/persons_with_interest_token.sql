-- uses: untyped_join
SELECT person_key, (len(tokens) + 1)::INTEGER AS token_count,
       concat('[', array_to_string(tokens, ', '), ', [', interests, ']]') AS line
FROM untyped_join
