-- uses: monthly_balances ledger_accounts position_history posted_transactions usd_rates
-- doubles: change_base flows_base investments_base exchange_base
WITH still_open AS (
    SELECT account_id FROM ledger_accounts WHERE closed = 0
), levels AS (
    SELECT book_id, month, in_cash, coalesce(in_securities, 0) AS in_securities
    FROM (SELECT book_id, month, sum(balance_base) AS in_cash
          FROM monthly_balances JOIN still_open USING (account_id) WHERE month >= '2025-06' GROUP BY ALL)
    LEFT JOIN (SELECT book_id, month, sum(value_base::DECIMAL(38, 8)) AS in_securities
               FROM position_history GROUP BY ALL) USING (book_id, month)
), moved AS (
    SELECT book_id, strftime(txn_date, '%Y-%m') AS month,
           sum(amount * exact_rate) FILTER (kind <> 'investment') AS paid,
           sum(amount * exact_rate) FILTER (kind = 'investment') AS traded
    FROM posted_transactions AS txn
    JOIN still_open USING (account_id)
    ASOF LEFT JOIN usd_rates AS rate ON txn.currency = rate.currency AND txn_date >= holds_from
    GROUP BY ALL
), rises AS (
    SELECT later.book_id, later.month, later.in_cash - earlier.in_cash AS cash_rise,
           later.in_securities - earlier.in_securities AS securities_rise
    FROM levels AS later
    JOIN levels AS earlier
        ON later.book_id = earlier.book_id
       AND later.month = strftime((earlier.month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m')
)
SELECT book_id, month, round(cash_rise + securities_rise) AS change_base, round(coalesce(paid, 0)) AS flows_base,
       round(coalesce(traded, 0) + securities_rise) AS investments_base,
       round(cash_rise - coalesce(paid, 0) - coalesce(traded, 0)) AS exchange_base
FROM rises LEFT JOIN moved USING (book_id, month)
