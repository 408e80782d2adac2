-- The valid lines with markup characters escaped in their tokens.
-- uses: split_lines
SELECT feed, received_at, tokens, tokens[1] AS id,
       list_transform(tokens, lambda token:
           replace(replace(replace(token, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')) AS escaped
FROM split_lines
WHERE reason IS NULL
