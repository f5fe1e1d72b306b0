SELECT from_ccy, to_ccy FROM fx_rates
EXCEPT
SELECT from_ccy, to_ccy FROM fx_rates WHERE rate_date >= DATE '2026-05-16'
