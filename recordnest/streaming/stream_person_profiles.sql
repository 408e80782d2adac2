-- uses: split_lines, person_profile_table
WITH latest AS (
    SELECT try_cast(tokens[1] AS INTEGER) AS id, tokens[2] AS forename, tokens[3] AS surname
    FROM split_lines
    WHERE feed = 'person_lines' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, forename DESC, surname DESC) = 1
)
SELECT DISTINCT * FROM person_profile_table SEMI JOIN latest USING (id, forename, surname)
