-- uses: current_drawings
SELECT drawing_id,
       format('Drawing[drawing_id={},loan_id={},outstanding={},start_date={},end_date={}]',
              drawing_id, coalesce(loan_id::VARCHAR, 'null'),
              CASE WHEN outstanding IS NULL THEN 'null'
                   ELSE format('Money[amount={},currency={}]', coalesce(outstanding.amount::VARCHAR, 'null'),
                               coalesce(outstanding.currency, 'null')) END,
              coalesce(start_date::VARCHAR, 'null'), coalesce(end_date::VARCHAR, 'null')) AS line
FROM current_drawings
