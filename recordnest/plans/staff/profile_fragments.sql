-- uses: escaped_lines
WITH lists AS (
    SELECT try_cast(id AS INTEGER) AS person_id,
           string_agg(format('<skill><name>{}</name><level>{}</level></skill>', escaped[2], escaped[3]), ''
                      ORDER BY tokens[2:3]) FILTER (feed = 'knowledge_lines') AS skills,
           string_agg(format('<interest>{}</interest>', escaped[2]), ''
                      ORDER BY tokens[2]) FILTER (feed = 'interest_lines') AS topics
    FROM escaped_lines
    GROUP BY person_id
)
SELECT try_cast(id AS INTEGER) AS id,
       format('<person><id>{}</id><forename>{}</forename><surname>{}</surname>{}{}</person>',
              try_cast(id AS INTEGER), escaped[2], escaped[3],
              coalesce('<knowledge>' || skills || '</knowledge>', '<knowledge/>'),
              coalesce('<interests>' || topics || '</interests>', '<interests/>')) AS xml,
       NOT regexp_matches(xml, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') AS well_formed
FROM escaped_lines LEFT JOIN lists ON person_id = try_cast(id AS INTEGER)
WHERE feed = 'person_lines'
