-- uses: split_lines
SELECT tokens[1] AS id,
       array_to_string(list_transform(tokens[1:3], lambda token:
           CASE WHEN contains(token, ',') OR contains(token, '"') OR token <> trim(token, ' ')
                THEN '"' || replace(token, '"', '""') || '"' ELSE token END), ',') AS csv_line
FROM split_lines
WHERE feed = 'counterparty_lines' AND reason IS NULL
