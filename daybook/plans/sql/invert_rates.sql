-- uses: merge_rates
SELECT * FROM merge_rates
UNION ALL
SELECT *
FROM (SELECT to_ccy, from_ccy, rate_date, 1 / rate, source || '-derived' FROM merge_rates) AS turned (from_ccy, to_ccy)
ANTI JOIN merge_rates USING (from_ccy, to_ccy, rate_date)
