-- uses: posted_transactions monthly_balances
-- doubles: net_change balance
SELECT active.*, balance
FROM (
    SELECT account_id, strftime(txn_date, '%Y-%m') AS month, book_id, currency, count(*) AS transactions,
           coalesce(sum(amount), 0) AS net_change
    FROM posted_transactions
    GROUP BY ALL
) AS active
JOIN monthly_balances USING (account_id, month)
