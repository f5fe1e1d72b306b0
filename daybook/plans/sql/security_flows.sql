-- uses: rated_trades
-- What each transaction on a security put in or took out, in USD.
SELECT security_id, book_id, security, ticker, txn_date,
       if(action = 'Add Shares', coalesce(cost_basis, 0) * exact_rate,
          if(action IN ('Buy', 'Buy to Cover'), -amount * exact_rate, 0)) AS invested,
       if(action IN ('Sell', 'Short Sell'), amount * exact_rate, 0) AS proceeds,
       if(action IN ('Dividend Income', 'Interest Income'), amount * exact_rate, 0) AS income
FROM rated_trades
WHERE security_id IS NOT NULL
