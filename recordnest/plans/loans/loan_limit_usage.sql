-- uses: current_loans, current_drawings
WITH watched AS (
    SELECT loan_id, commitment, start_date AS first_day, least(end_date, DATE '2025-12-31') AS last_day
    FROM current_loans
), turning_days AS (
    SELECT loan_id, first_day AS day FROM watched
    UNION SELECT loan_id, start_date FROM current_drawings
    UNION SELECT loan_id, end_date + 1 FROM current_drawings
), periods AS (
    SELECT loan_id, day, coalesce(lead(day) OVER (PARTITION BY loan_id ORDER BY day), last_day + 1) - day AS days,
           (SELECT coalesce(sum(d.outstanding.amount), 0) FROM current_drawings d
            WHERE d.loan_id = w.loan_id AND d.outstanding.currency = w.commitment.currency
              AND d.start_date <= day AND (d.end_date IS NULL OR day <= d.end_date)) AS used
    FROM watched w JOIN turning_days USING (loan_id)
    WHERE day BETWEEN first_day AND last_day
)
SELECT loan_id, max(used) AS peak_use, first(day ORDER BY used DESC, day) AS peak_day,
       CASE WHEN commitment.amount IS NOT NULL
            THEN coalesce(sum(days) FILTER (used > commitment.amount), 0) END::INTEGER AS days_over
FROM watched LEFT JOIN periods USING (loan_id)
GROUP BY loan_id, commitment
