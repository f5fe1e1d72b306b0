-- uses: book_months ledger_accounts posted_transactions usd_rates
-- doubles: balance balance_base
WITH balances AS (
    SELECT holder.account_id, month, holder.book_id, month_end, holder.account, account_type, holder.currency,
           coalesce(sum(amount), 0) AS balance
    FROM ledger_accounts AS holder
    JOIN book_months USING (book_id)
    LEFT JOIN posted_transactions AS txn ON txn.account_id = holder.account_id AND txn_date <= month_end
    GROUP BY ALL
)
SELECT balances.*, fx_rate, round(balance * exact_rate, 2) AS balance_base
FROM balances ASOF LEFT JOIN usd_rates AS rate ON balances.currency = rate.currency AND month_end >= holds_from
