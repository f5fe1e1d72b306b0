-- uses: daily_quotes
-- doubles: close_price
SELECT *
FROM daily_quotes
WHERE security_id IS NOT NULL
QUALIFY quote_date = max(quote_date) OVER (PARTITION BY book_id, security_id)
