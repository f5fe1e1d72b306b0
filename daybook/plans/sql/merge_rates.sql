-- uses: rates_from_spot
SELECT * FROM fx_rates
UNION ALL
SELECT * FROM rates_from_spot ANTI JOIN fx_rates USING (from_ccy, to_ccy, rate_date)
