-- uses: current_loans, current_drawings
WITH amounts AS (
    SELECT 'committment' AS tag, loan_id AS id, commitment AS money FROM current_loans
    UNION ALL SELECT 'undrawn', loan_id, undrawn FROM current_loans
    UNION ALL SELECT 'outstanding', drawing_id, outstanding FROM current_drawings
), contents AS (
    SELECT tag, id, concat(
        '<amount>' || money.amount || '</amount>',
        '<currency>' || replace(money.currency, '&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace(chr(10), '&#10;').replace(chr(13), '&#13;') || '</currency>') AS content
    FROM amounts
    WHERE money IS NOT NULL
), elements AS (
    SELECT tag, id, format(CASE WHEN content = '' THEN '<{0}/>' ELSE '<{0}>{1}</{0}>' END, tag, content) AS element
    FROM contents
), lists AS (
    SELECT loan_id, string_agg(concat(
        '<drawing><id>', drawing_id, '</id>', element, '<startDate>' || start_date || '</startDate>',
        '<endDate>' || end_date || '</endDate>', '</drawing>'), '' ORDER BY drawing_id) AS items
    FROM current_drawings LEFT JOIN elements ON tag = 'outstanding' AND id = drawing_id
    GROUP BY loan_id
)
SELECT loan_id, concat(
    '<loan><id>', loan_id, '</id>',
    '<startDate>' || start_date || '</startDate>', '<endDate>' || end_date || '</endDate>',
    '<countpartyId>' || replace(counterparty_id, '&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
        .replace(chr(10), '&#10;').replace(chr(13), '&#13;') || '</countpartyId>',
    granted.element, unused.element, coalesce('<drawings>' || items || '</drawings>', '<drawings/>'), '</loan>') AS xml
FROM current_loans
LEFT JOIN lists USING (loan_id)
LEFT JOIN elements granted ON granted.tag = 'committment' AND granted.id = loan_id
LEFT JOIN elements unused ON unused.tag = 'undrawn' AND unused.id = loan_id
