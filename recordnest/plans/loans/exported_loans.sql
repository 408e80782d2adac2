-- uses: current_loans, current_drawings
WITH contents AS (
    SELECT loan_id, concat(counterparty_id, commitment.currency, undrawn.currency) AS text, start_date, end_date
    FROM current_loans
    UNION ALL SELECT loan_id, outstanding.currency, start_date, end_date FROM current_drawings
), unwritable AS (
    SELECT loan_id FROM contents
    WHERE regexp_matches(text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
       OR year(start_date) NOT BETWEEN 1 AND 9999 OR year(end_date) NOT BETWEEN 1 AND 9999
), lists AS (
    SELECT loan_id,
           list({drawing_id: drawing_id, outstanding: outstanding, start_date: start_date, end_date: end_date}
                ORDER BY drawing_id) AS items
    FROM current_drawings
    GROUP BY loan_id
)
SELECT * EXCLUDE (received_at, items), coalesce(items, []) AS drawings
FROM current_loans ANTI JOIN unwritable USING (loan_id) LEFT JOIN lists USING (loan_id)
