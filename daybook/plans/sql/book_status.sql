-- uses: infer_base_currency posted_transactions ledger_accounts
SELECT *
FROM infer_base_currency AS b,
LATERAL (SELECT count(*) AS transactions, min(txn_date) AS first_date, max(txn_date) AS last_date
         FROM posted_transactions WHERE book_id = b.book_id),
LATERAL (SELECT count(*) AS open_accounts, count(DISTINCT currency) AS currencies
         FROM ledger_accounts WHERE book_id = b.book_id AND closed = 0)
