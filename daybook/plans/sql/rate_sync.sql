-- uses: choose_rate_series offered_series rates_from_spot
WITH cache AS (
    SELECT *
    FROM fx_rates
    WHERE to_ccy <> 'USD'
       OR from_ccy NOT IN (SELECT currency FROM choose_rate_series WHERE choice NOT IN ('cache', 'none'))
    UNION ALL
    SELECT currency, 'USD', rate_date, rate, provider
    FROM offered_series JOIN choose_rate_series USING (currency)
    WHERE provider = choice AND choice <> 'cache'
), direct AS (
    SELECT *
    FROM (
        SELECT *, 1 AS layer FROM cache
        UNION ALL SELECT *, 2 FROM rates_from_spot
        UNION ALL SELECT to_ccy, from_ccy, rate_date, 1 / rate, source || '-derived', 3 FROM cache
    )
    QUALIFY layer = min(layer) OVER (PARTITION BY from_ccy, to_ccy, rate_date)
), complete AS (
    SELECT *
    FROM (
        SELECT * FROM direct
        UNION ALL
        SELECT sold.from_ccy, bought.from_ccy, rate_date, sold.rate / bought.rate, 'cross-derived', 4
        FROM direct AS sold JOIN direct AS bought USING (rate_date)
        WHERE sold.to_ccy = 'USD' AND bought.to_ccy = 'USD' AND sold.from_ccy <> bought.from_ccy
    )
    QUALIFY layer = min(layer) OVER (PARTITION BY from_ccy, to_ccy, rate_date)
)
SELECT from_ccy, to_ccy, source, min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS days,
       last(rate ORDER BY rate_date) AS last_rate
FROM complete
GROUP BY ALL
