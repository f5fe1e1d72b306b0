-- uses: current_holdings latest_usd_rates
-- doubles: value_base unrealized_gain_base
SELECT book_id, count(*) AS positions, round(sum(value_base)) AS value_base,
       round(sum(unrealized_gain * exact_rate)) AS unrealized_gain_base,
       min(price_date) AS oldest_price, max(price_date) AS newest_price
FROM current_holdings LEFT JOIN latest_usd_rates USING (currency)
GROUP BY book_id
