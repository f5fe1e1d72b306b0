SELECT from_ccy, to_ccy, source, min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS days,
       last(rate ORDER BY rate_date) AS last_rate
FROM fx_rates
GROUP BY ALL
