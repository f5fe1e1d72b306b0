-- uses: security_return
-- doubles: invested_base proceeds_base income_base realized_gain_base gain_pct
SELECT security_id, book_id, security, ticker, first_trade, last_trade, invested_base, proceeds_base, income_base,
       total_gain_base AS realized_gain_base, gain_pct
FROM security_return
WHERE status = 'closed'
