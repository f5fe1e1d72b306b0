-- uses: current_holdings
-- doubles: units price value value_base
SELECT position_id, book_id, account, units, price, currency, value, value_base
FROM current_holdings
WHERE ticker = 'ORB1'
