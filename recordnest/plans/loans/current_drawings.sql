SELECT * FROM drawings
QUALIFY row_number() OVER (
    PARTITION BY drawing_id
    ORDER BY received_at DESC, loan_id DESC NULLS LAST,
             outstanding IS NULL, outstanding.amount DESC NULLS LAST, outstanding.currency DESC NULLS LAST,
             start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1
