-- uses: current_drawings
WITH month_ends AS (
    SELECT last_day(month) AS month_end FROM range(DATE '2015-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) months(month)
)
SELECT month_end, d.outstanding.currency, count(*) AS drawing_count, sum(d.outstanding.amount) AS outstanding
FROM current_drawings d JOIN month_ends ON month_end BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
WHERE d.outstanding.amount IS NOT NULL AND d.outstanding.currency IS NOT NULL
GROUP BY ALL
