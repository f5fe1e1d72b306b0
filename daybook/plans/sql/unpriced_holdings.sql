-- uses: current_holdings
-- doubles: units price
SELECT position_id, book_id, account, security, ticker, units, price, price_date, currency
FROM current_holdings
WHERE (price_date >= DATE '2026-05-16') IS NOT TRUE
