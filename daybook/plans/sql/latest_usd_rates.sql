-- uses: usd_rates
SELECT currency, fx_rate, exact_rate FROM usd_rates WHERE is_latest
