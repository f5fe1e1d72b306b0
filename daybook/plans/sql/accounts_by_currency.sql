-- uses: ledger_accounts
SELECT book_id, currency, count(*) AS accounts, count(*) FILTER (is_investment) AS investment,
       count(*) FILTER (is_liability) AS liability
FROM ledger_accounts
WHERE closed = 0
GROUP BY ALL
