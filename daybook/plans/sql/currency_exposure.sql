-- uses: ledger_accounts posted_transactions current_holdings latest_usd_rates
-- doubles: cash securities total_base share_pct
WITH cash_side AS (
    SELECT book_id, currency, sum(amount) AS posted, true AS has_cash
    FROM posted_transactions
    WHERE txn_date <= DATE '2026-06-15' AND account_id IN (SELECT account_id FROM ledger_accounts WHERE closed = 0)
    GROUP BY ALL
), security_side AS (
    SELECT book_id, currency, sum(value) AS held, sum(value_base) AS held_base, true AS has_securities
    FROM current_holdings
    GROUP BY ALL
), sides AS (
    SELECT *, coalesce(posted * exact_rate + held_base, posted * exact_rate, held_base::DECIMAL(38, 16)) AS worth
    FROM cash_side FULL JOIN security_side
      ON cash_side.book_id = security_side.book_id AND cash_side.currency IS NOT DISTINCT FROM security_side.currency,
    LATERAL (SELECT coalesce(cash_side.book_id, security_side.book_id) AS book,
                    coalesce(cash_side.currency, security_side.currency) AS code)
    LEFT JOIN latest_usd_rates AS rate ON rate.currency = code
)
SELECT book AS book_id, code AS currency,
       coalesce(round(posted, 2), if(has_securities, 0, NULL)) AS cash,
       coalesce(held, if(has_cash, 0, NULL)) AS securities,
       round(worth) AS total_base,
       round((100 * worth / nullif(sum(worth) OVER (PARTITION BY book), 0))::DECIMAL(38, 9), 1) AS share_pct
FROM sides
