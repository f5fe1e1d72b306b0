-- uses: rate_table_rebuild
-- Each rate of the full table with the day it holds from; a pair's earliest one holds from the beginning of time.
SELECT from_ccy, to_ccy,
       if(rate_date = min(rate_date) OVER (PARTITION BY from_ccy, to_ccy), DATE '0001-01-01', rate_date) AS holds_from,
       rate, rate::VARCHAR::DECIMAL(38, 20) AS exact_rate
FROM rate_table_rebuild
