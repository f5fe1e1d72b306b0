-- uses: invert_rates
SELECT * FROM invert_rates
UNION ALL
SELECT *
FROM (
    SELECT sold.from_ccy, bought.from_ccy AS to_ccy, rate_date, sold.rate / bought.rate, 'cross-derived'
    FROM invert_rates AS sold JOIN invert_rates AS bought USING (rate_date)
    WHERE sold.to_ccy = 'USD' AND bought.to_ccy = 'USD' AND sold.from_ccy <> bought.from_ccy
)
ANTI JOIN invert_rates USING (from_ccy, to_ccy, rate_date)
