-- uses: current_loans, current_drawings
SELECT loan_id, count(drawing_id) AS drawing_count,
       count(drawing_id) FILTER ((outstanding.currency = commitment.currency) IS NOT TRUE) AS foreign_count,
       coalesce(sum(outstanding.amount) FILTER (outstanding.currency = commitment.currency), 0) AS drawn,
       any_value(commitment.amount::DECIMAL(38, 2) - undrawn.amount) FILTER (commitment.currency = undrawn.currency)
           - drawn AS undrawn_gap,
       drawn > any_value(commitment.amount) AS overdrawn,
       count(*) FILTER (d.start_date < l.start_date OR d.end_date > l.end_date) AS outside_term_count
FROM current_loans l LEFT JOIN current_drawings d USING (loan_id)
GROUP BY loan_id
