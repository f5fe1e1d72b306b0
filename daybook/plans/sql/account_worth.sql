-- uses: ledger_accounts posted_transactions current_holdings latest_usd_rates
-- The unrounded figures of every open account.
SELECT account_id, book_id, account, account_type, currency,
       coalesce(posted, 0) AS cash, coalesce(held, 0) AS securities,
       cash * exact_rate + coalesce(held_base, 0) AS worth
FROM ledger_accounts
LEFT JOIN (SELECT account_id, sum(amount) AS posted
           FROM posted_transactions WHERE txn_date <= DATE '2026-06-15' GROUP BY ALL) USING (account_id)
LEFT JOIN (SELECT account_id, sum(value) AS held, sum(value_base) AS held_base
           FROM current_holdings GROUP BY ALL) USING (account_id)
LEFT JOIN latest_usd_rates USING (currency)
WHERE closed = 0
