-- uses: book_months ledger_accounts investment_transactions live_securities usd_rates
-- doubles: units price
WITH held AS (
    SELECT account_id, security_id, month, month_end, book_id,
           coalesce(security.currency, trade.currency) AS currency, sum(units) AS units
    FROM investment_transactions AS trade
    JOIN live_securities AS security USING (book_id, security_id)
    JOIN book_months USING (book_id)
    WHERE txn_date <= month_end AND month >= '2025-06'
      AND book_id IN (SELECT book_id FROM ledger_accounts WHERE closed = 0)
    GROUP BY ALL
), last_of_day AS (
    SELECT security_id, (TIMESTAMP '2001-01-01' + to_seconds(quote_secs))::DATE AS quote_date, close_price AS price
    FROM security_quotes
    WHERE deletion_count = 0 AND close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY security_id, quote_date ORDER BY quote_secs DESC, close_price DESC) = 1
)
SELECT account_id, held.security_id, month, book_id, held.currency, units, price,
       (units * price)::DOUBLE * fx_rate AS value_base
FROM held
ASOF LEFT JOIN last_of_day ON held.security_id = last_of_day.security_id AND month_end >= quote_date
ASOF LEFT JOIN usd_rates AS rate ON held.currency = rate.currency AND month_end >= holds_from
WHERE abs(units) > 0.000001
