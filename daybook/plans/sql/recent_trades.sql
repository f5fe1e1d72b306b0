-- uses: rated_trades
-- doubles: units amount amount_base commission
SELECT txn_id, book_id, txn_date, account, action, security, ticker, round(trade.units, 4) AS units,
       round(trade.amount, 2) AS amount, currency, round(trade.amount * exact_rate) AS amount_base,
       round(trade.commission, 2) AS commission, note
FROM rated_trades AS trade
WHERE in_period
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY txn_date DESC, txn_id) <= 100
