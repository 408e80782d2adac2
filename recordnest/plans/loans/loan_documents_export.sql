-- uses: exported_loans
WITH numbered AS (
    SELECT *, unnest(range(least(len(drawings), 1), len(drawings) + 1))::INTEGER AS place FROM exported_loans
)
SELECT loan_id, place AS drawing_position, start_date, end_date, counterparty_id,
       commitment.amount AS commitment_amount, commitment.currency AS commitment_currency,
       undrawn.amount AS undrawn_amount, undrawn.currency AS undrawn_currency,
       drawings[place].drawing_id AS drawing_id,
       drawings[place].outstanding.amount AS outstanding_amount,
       drawings[place].outstanding.currency AS outstanding_currency,
       drawings[place].start_date AS drawing_start, drawings[place].end_date AS drawing_end
FROM numbered
