-- uses: security_flows current_holdings
-- doubles: invested_base proceeds_base income_base value_now_base total_gain_base gain_pct
SELECT security_id, book_id, security, ticker, if(units_now > 0.000001, 'open', 'closed') AS status,
       first_trade, last_trade, round(paid_in) AS invested_base, round(sold_for) AS proceeds_base,
       round(paid_out) AS income_base, round(worth) AS value_now_base, round(gain) AS total_gain_base,
       if(paid_in > 0, round((100 * gain / paid_in)::DECIMAL(38, 9), 1), NULL) AS gain_pct
FROM (
    SELECT security_id, book_id, security, ticker, units_now, min(txn_date) AS first_trade, max(txn_date) AS last_trade,
           sum(invested) AS paid_in, sum(proceeds) AS sold_for, sum(income) AS paid_out,
           coalesce(held, 0) AS worth, worth + sold_for + paid_out - paid_in AS gain
    FROM security_flows
    LEFT JOIN (SELECT security_id, sum(units) AS units_now, sum(value_base) AS held FROM current_holdings GROUP BY ALL)
        USING (security_id)
    GROUP BY security_id, book_id, security, ticker, units_now, held
)
