SELECT * FROM loans
QUALIFY row_number() OVER (
    PARTITION BY loan_id
    ORDER BY received_at DESC, start_date DESC NULLS LAST, end_date DESC NULLS LAST, counterparty_id DESC NULLS LAST,
             commitment IS NULL, commitment.amount DESC NULLS LAST, commitment.currency DESC NULLS LAST,
             undrawn IS NULL, undrawn.amount DESC NULLS LAST, undrawn.currency DESC NULLS LAST) = 1
