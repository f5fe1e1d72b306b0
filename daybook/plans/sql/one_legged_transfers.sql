-- uses: categorised_lines transfer_counterparts
-- doubles: amount
SELECT line_id, book_id, txn_date, account, payee, amount, currency, transfer_ref, note
FROM categorised_lines JOIN transfer_counterparts USING (line_id, book_id)
WHERE transfer_account_id IS NULL
