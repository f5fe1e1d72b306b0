-- uses: ledger_accounts current_holdings posted_transactions
SELECT book_id, currency, 'USD' AS base,
       coalesce((SELECT min(txn_date) FROM posted_transactions AS txn WHERE txn.book_id = used.book_id),
                DATE '2025-06-15') AS since
FROM (SELECT book_id, currency FROM ledger_accounts UNION SELECT book_id, currency FROM current_holdings) AS used
WHERE currency <> 'USD'
