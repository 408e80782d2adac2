-- uses: current_loans
WITH texts AS (
    SELECT *, list_transform([commitment, undrawn], lambda money:
        CASE WHEN money IS NULL THEN 'null'
             ELSE format('Money(amount={}, currency={})',
                         coalesce(money.amount::VARCHAR, 'null'), coalesce(money.currency, 'null')) END) AS amounts
    FROM current_loans
)
SELECT loan_id,
       format('Loan(loan_id={}, start_date={}, end_date={}, counterparty_id={}, commitment={}, undrawn={})',
              loan_id, coalesce(start_date::VARCHAR, 'null'), coalesce(end_date::VARCHAR, 'null'),
              coalesce(counterparty_id, 'null'), amounts[1], amounts[2]) AS line
FROM texts
