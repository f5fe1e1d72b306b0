-- uses: live_positions live_lots
-- doubles: units cost_basis cost_per_unit price value unrealized_gain gain_pct
SELECT position_id, lot_no, book_id, account, security, ticker, currency,
       (TIMESTAMP '2001-01-01' + to_seconds(acquired_secs))::DATE AS acquired,
       (DATE '2026-06-15' - acquired)::INT AS days_held, round(held, 4) AS units, round(cost, 2) AS cost_basis,
       round((cost / held)::DECIMAL(38, 10), 4) AS cost_per_unit, price, round(held * price, 2) AS value,
       round(held * price - cost, 2) AS unrealized_gain,
       round((100 * (held * price - cost) / cost)::DECIMAL(38, 9), 1) AS gain_pct
FROM live_positions
JOIN (SELECT position_id, lot_no, acquired_secs, units::DECIMAL(38, 8) AS held, cost_basis AS cost FROM live_lots)
    USING (position_id)
WHERE abs(held) > 0.000001 AND cost <> 0
