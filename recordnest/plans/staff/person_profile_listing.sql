-- uses: bracketed_profiles
SELECT id, concat('(', id, ',', line, ')') AS line FROM bracketed_profiles
