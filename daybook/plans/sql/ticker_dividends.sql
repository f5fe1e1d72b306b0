-- uses: rated_trades
-- doubles: amount amount_base
SELECT line_id, txn_id, book_id, txn_date, account, trade.amount, currency,
       round(trade.amount * exact_rate, 2) AS amount_base
FROM rated_trades AS trade JOIN split_lines USING (txn_id, book_id)
WHERE deletion_count = 0 AND ticker = 'ORB1' AND action = 'Dividend Income'
