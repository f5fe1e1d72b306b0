-- uses: live_positions live_lots latest_usd_rates
-- doubles: units price value cost_basis unrealized_gain value_base
SELECT position_id, book_id, account_id, account, security_id, security, ticker, asset_class, currency,
       units, price, price_date, round(units * price, 2) AS value, cost_basis,
       round(units * price - cost_basis, 2) AS unrealized_gain, fx_rate, round(value * exact_rate, 2) AS value_base
FROM live_positions
JOIN (SELECT position_id, sum(units) AS units, sum(cost_basis) AS cost_basis FROM live_lots GROUP BY ALL)
    USING (position_id)
LEFT JOIN latest_usd_rates USING (currency)
WHERE closed = 0 AND abs(units) > 0.000001
