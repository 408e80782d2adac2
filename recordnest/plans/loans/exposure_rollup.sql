-- uses: running_drawings
WITH classified AS (
    SELECT currency, amount, coalesce(year(end_date), 9999)::INTEGER AS maturity_year,
           coalesce((SELECT min(counterparty_type) FROM counterparties c WHERE c.counterparty_id = d.counterparty_id),
                    'unknown') AS counterparty_type
    FROM running_drawings d
)
SELECT (3 - grouping(counterparty_type) - grouping(maturity_year))::INTEGER AS depth,
       currency, counterparty_type, maturity_year, count(*) AS drawing_count, sum(amount) AS outstanding
FROM classified
GROUP BY currency, ROLLUP (counterparty_type, maturity_year)
