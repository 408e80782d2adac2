-- The valid lines whose fields XML 1.0 can carry.
-- uses: split_lines
SELECT feed, tokens
FROM split_lines
WHERE reason IS NULL
  AND NOT regexp_matches(array_to_string(tokens[1:needed], ''), '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
