-- uses: rated_trades
-- doubles: amount amount_base
SELECT book_id, year(txn_date)::INT AS year, security, ticker, action, currency, count(*) AS payments,
       round(sum(amount), 2) AS amount, round(sum(amount * exact_rate)) AS amount_base
FROM rated_trades
WHERE in_period AND action IN ('Dividend Income', 'Interest Income')
GROUP BY ALL
