-- uses: ledger_accounts current_holdings usd_rates
SELECT book_id, currency
FROM (SELECT book_id, currency FROM ledger_accounts WHERE closed = 0
      UNION SELECT book_id, currency FROM current_holdings)
WHERE currency NOT IN (SELECT currency FROM usd_rates)
