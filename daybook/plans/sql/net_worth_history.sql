-- uses: monthly_balances ledger_accounts position_history
-- doubles: cash_base securities_base net_worth_base
WITH cash AS (
    SELECT book_id, month, sum(balance_base) AS in_cash
    FROM monthly_balances SEMI JOIN (FROM ledger_accounts WHERE closed = 0) USING (account_id)
    WHERE month >= '2025-06'
    GROUP BY ALL
), held AS (
    SELECT book_id, month, sum(value_base::DECIMAL(38, 8)) AS in_securities FROM position_history GROUP BY ALL
)
SELECT book_id, month, round(in_cash) AS cash_base, round(coalesce(in_securities, 0)) AS securities_base,
       round(in_cash + coalesce(in_securities, 0)) AS net_worth_base
FROM cash LEFT JOIN held USING (book_id, month)
