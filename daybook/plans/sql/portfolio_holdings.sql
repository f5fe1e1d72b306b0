-- uses: current_holdings
-- doubles: units price value cost_basis unrealized_gain gain_pct value_base weight_pct
SELECT position_id, book_id, account, security, ticker, currency, round(h.units, 4) AS units, price, price_date,
       round(h.value) AS value, round(h.cost_basis) AS cost_basis, round(h.unrealized_gain) AS unrealized_gain,
       if(h.cost_basis > 0, round((100 * h.unrealized_gain / h.cost_basis)::DECIMAL(38, 9), 1), NULL) AS gain_pct,
       round(h.value_base) AS value_base,
       round((100 * h.value_base / nullif(sum(h.value_base) OVER (PARTITION BY book_id), 0))::DECIMAL(38, 9), 1)
           AS weight_pct
FROM current_holdings AS h
