SELECT c.*, coalesce((
    SELECT list({loan_id: loan_id, start_date: start_date, end_date: end_date}
                ORDER BY loan_id, start_date NULLS FIRST, end_date NULLS FIRST)
    FROM loans l
    WHERE l.counterparty_id = c.counterparty_id
), []) AS loans
FROM counterparties c
