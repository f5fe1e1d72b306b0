-- uses: ledger_accounts posted_transactions
SELECT account_id, book_id, account, account_type, currency, institution, last_transaction, last_download_date,
       least(DATE '2026-06-15' - ifnull(last_transaction, DATE '1900-01-01'),
             DATE '2026-06-15' - ifnull(last_download_date, DATE '1900-01-01'))::INT AS days_silent
FROM ledger_accounts
LEFT JOIN (SELECT account_id, max(txn_date) AS last_transaction FROM posted_transactions GROUP BY ALL)
    USING (account_id)
WHERE closed = 0 AND days_silent > 30
