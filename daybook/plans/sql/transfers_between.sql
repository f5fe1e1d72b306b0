-- uses: ledger_lines
-- doubles: amount
SELECT line_id, book_id, txn_date, account, transfer_account, amount, currency
FROM ledger_lines
WHERE contains(lower(account), 'checking') AND contains(lower(transfer_account), 'savings')
