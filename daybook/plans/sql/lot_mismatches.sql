-- uses: unit_gaps live_positions
-- doubles: lot_units transaction_units difference
SELECT position_id, book_id, account, security, ticker, round(by_lots, 4) AS lot_units,
       round(by_trades, 4) AS transaction_units, round(by_lots - by_trades, 4) AS difference
FROM unit_gaps JOIN live_positions USING (position_id, book_id)
