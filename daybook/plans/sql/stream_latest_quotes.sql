-- uses: latest_quotes
-- doubles: price
SELECT book_id, security_id, quote_date AS price_date, close_price AS price FROM latest_quotes
