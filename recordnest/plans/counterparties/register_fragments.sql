WITH escaped AS (
    SELECT counterparty_id AS id,
           list_transform([counterparty_id, counterparty_name, counterparty_type], lambda text:
               text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                   .replace(chr(10), '&#10;').replace(chr(13), '&#13;')) AS texts
    FROM counterparties
)
SELECT id, concat('<counterparty>', '<id>' || texts[1] || '</id>', '<name>' || texts[2] || '</name>',
                  '<type>' || texts[3] || '</type>', '</counterparty>') AS xml,
       NOT regexp_matches(xml, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') AS well_formed
FROM escaped
