-- uses: monthly_balances
-- doubles: balance balance_base
SELECT account_id, month, book_id, account, currency, balance, balance_base
FROM monthly_balances
WHERE month >= '2025-06' AND contains(lower(account), 'card')
