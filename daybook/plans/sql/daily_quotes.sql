-- doubles: close_price
SELECT book_id, security_id, (TIMESTAMP '2001-01-01' + to_seconds(quote_secs))::DATE AS quote_date,
       max(close_price) AS close_price
FROM security_quotes
WHERE deletion_count = 0 AND security_quotes.close_price IS NOT NULL
GROUP BY ALL
