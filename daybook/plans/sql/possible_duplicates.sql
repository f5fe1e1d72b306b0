-- uses: look_alike_groups
-- doubles: amount
SELECT * EXCLUDE (last_txn_id, in_period)
FROM look_alike_groups
WHERE in_period
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY abs(amount) DESC NULLS LAST, first_txn_id) <= 50
