-- uses: current_loans, effective_ratings
SELECT loan_id, l.counterparty_id, start_date, rating_type, grade, valid_from
FROM current_loans l
LEFT JOIN effective_ratings r ON r.counterparty_id = l.counterparty_id AND start_date BETWEEN valid_from AND valid_till
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY valid_from DESC, notch DESC, rating_type) = 1
