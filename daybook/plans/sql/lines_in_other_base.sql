-- uses: categorised_lines pair_rates rate_table_rebuild
-- doubles: amount amount_base
SELECT line_id, book_id, txn_date, currency, amount, 'EUR' AS base_currency,
       if(currency = 'EUR', 1, rate) AS fx_rate,
       round(round(amount * if(currency = 'EUR', 1, exact_rate), 8), 2) AS amount_base,
       NOT EXISTS (FROM rate_table_rebuild AS known
                   WHERE known.to_ccy = 'EUR' AND known.source NOT IN ('spot', 'spot-derived')) AS spot_only
FROM categorised_lines
ASOF LEFT JOIN (FROM pair_rates WHERE to_ccy = 'EUR') ON currency = from_ccy AND txn_date >= holds_from
