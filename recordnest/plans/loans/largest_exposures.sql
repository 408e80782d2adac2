-- uses: running_drawings
SELECT currency,
       (row_number() OVER (PARTITION BY currency ORDER BY sum(amount) DESC, counterparty_id))::INTEGER AS place,
       counterparty_id, sum(amount) AS outstanding, count(DISTINCT loan_id) AS loan_count
FROM running_drawings
WHERE counterparty_id IS NOT NULL
GROUP BY currency, counterparty_id
QUALIFY place <= 10
