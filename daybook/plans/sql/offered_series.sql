-- uses: feed_rates
-- The series into USD that a refresh can choose from. A reversed chart file is offered only without a direct one.
SELECT from_ccy AS currency, provider, rate_date, rate
FROM feed_rates
WHERE to_ccy = 'USD'
  AND feed_id IN (SELECT last(feed_id ORDER BY fetched_at, feed_id) FROM rate_feeds GROUP BY file_name)
QUALIFY rank() OVER (PARTITION BY from_ccy, provider ORDER BY starts_with(file_name, 'USD')) = 1
UNION ALL
SELECT from_ccy, 'cache', rate_date, rate FROM fx_rates WHERE to_ccy = 'USD'
