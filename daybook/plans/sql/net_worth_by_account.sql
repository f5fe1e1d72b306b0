-- uses: account_worth
-- doubles: cash securities total total_base
SELECT account_id, book_id, account, account_type, currency, round(w.cash, 2) AS cash, securities,
       round(w.cash + securities, 2) AS total, round(worth) AS total_base
FROM account_worth AS w
WHERE abs(w.cash) + abs(securities) > 0.005
