-- uses: current_loans, current_drawings
SELECT loan_id, l.counterparty_id, d.outstanding.amount, d.outstanding.currency, d.end_date
FROM current_drawings d LEFT JOIN current_loans l USING (loan_id)
WHERE d.outstanding.amount IS NOT NULL AND d.outstanding.currency IS NOT NULL
  AND d.start_date <= DATE '2024-12-31' AND (d.end_date IS NULL OR d.end_date >= DATE '2024-12-31')
