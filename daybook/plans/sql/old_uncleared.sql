-- uses: ledger_transactions
-- doubles: net_amount
SELECT account_id, book_id, account, currency, count(*) AS uncleared, min(txn_date) AS oldest,
       round(sum(amount), 2) AS net_amount
FROM ledger_transactions
WHERE kind = 'cashflow' AND status = 'uncleared' AND DATE '2026-06-15' - txn_date > 90
GROUP BY ALL
