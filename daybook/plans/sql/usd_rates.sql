-- Each rate into USD with the day it holds from; a currency's earliest one holds from the beginning of time.
SELECT from_ccy AS currency,
       if(rate_date = min(rate_date) OVER (PARTITION BY from_ccy), DATE '0001-01-01', rate_date) AS holds_from,
       rate_date = max(rate_date) OVER (PARTITION BY from_ccy) AS is_latest,
       rate AS fx_rate,
       rate::VARCHAR::DECIMAL(38, 12) AS exact_rate
FROM fx_rates
WHERE to_ccy = 'USD' AND from_ccy <> 'USD'
UNION ALL
SELECT 'USD', DATE '0001-01-01', true, 1, 1
