SELECT drawing_id, loan_id, min(d.received_at) AS first_seen, min(l.received_at) AS loan_seen,
       CASE WHEN loan_seen IS NULL THEN 'waiting' WHEN loan_seen > first_seen THEN 'held' ELSE 'direct' END AS status,
       CASE WHEN loan_seen IS NOT NULL THEN greatest(first_seen, loan_seen) END AS released_at
FROM drawings d LEFT JOIN loans l USING (loan_id)
WHERE loan_id IS NOT NULL
GROUP BY drawing_id, loan_id
