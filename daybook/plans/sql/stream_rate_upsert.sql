-- uses: feed_rates
SELECT from_ccy, to_ccy, provider, rate_date, rate, feed_id
FROM feed_rates
QUALIFY row_number() OVER (PARTITION BY from_ccy, to_ccy, provider, rate_date
                           ORDER BY fetched_at DESC, feed_id DESC) = 1
