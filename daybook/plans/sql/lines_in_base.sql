-- uses: categorised_lines usd_rates
-- doubles: amount amount_base
SELECT line.* EXCLUDE (status), 'USD' AS base_currency, fx_rate, round(amount * exact_rate, 2) AS amount_base
FROM categorised_lines AS line
ASOF LEFT JOIN usd_rates AS rate ON line.currency = rate.currency AND txn_date >= holds_from
