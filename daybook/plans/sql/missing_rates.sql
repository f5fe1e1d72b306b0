-- uses: required_rate_pairs
SELECT book_id, currency, base, min(rate_date) AS first_rate, max(rate_date) AS last_rate,
       nullif(count(rate_date), 0) AS days,
       if(last_rate >= DATE '2026-05-16', 'ok', if(days > 0, 'stale', 'no rates')) AS state
FROM required_rate_pairs LEFT JOIN fx_rates ON from_ccy = currency AND to_ccy = base
GROUP BY book_id, currency, base
