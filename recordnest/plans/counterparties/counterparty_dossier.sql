-- uses: current_loans, current_drawings
WITH drawing_lists AS (
    SELECT loan_id,
           list({drawing_id: drawing_id, amount: outstanding.amount, currency: outstanding.currency}
                ORDER BY drawing_id) AS items
    FROM current_drawings
    GROUP BY loan_id
), loan_lists AS (
    SELECT counterparty_id,
           list({loan_id: loan_id, amount: commitment.amount, currency: commitment.currency,
                 drawings: coalesce(items, [])} ORDER BY loan_id) AS items
    FROM current_loans LEFT JOIN drawing_lists USING (loan_id)
    GROUP BY counterparty_id
), agency_lists AS (
    SELECT counterparty_id, list(DISTINCT rating_type ORDER BY rating_type) AS names
    FROM ratings
    WHERE rating_type IS NOT NULL
    GROUP BY counterparty_id
)
SELECT counterparty_id, coalesce(names, []) AS agencies, coalesce(items, []) AS loans
FROM (SELECT DISTINCT counterparty_id FROM counterparties)
LEFT JOIN agency_lists USING (counterparty_id)
LEFT JOIN loan_lists USING (counterparty_id)
