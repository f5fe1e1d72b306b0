-- uses: ledger_transactions
SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, book_id, account_id, account, txn_date, payee, amount,
       currency, count(*) AS copies, string_agg(status, ', ' ORDER BY status) AS statuses,
       txn_date BETWEEN DATE '2025-06-15' AND DATE '2026-06-15' AS in_period
FROM ledger_transactions
WHERE kind = 'cashflow'
GROUP BY ALL
HAVING copies >= 2
