-- uses: look_alike_groups
-- doubles: amount
SELECT first_txn_id, last_txn_id, book_id, account_id, txn_date, payee, amount, copies FROM look_alike_groups
