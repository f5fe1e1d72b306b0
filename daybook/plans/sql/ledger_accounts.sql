-- doubles: credit_limit bank_balance
SELECT account_id, book_id, name AS account, account_type, currency, closed, active,
       starts_with(upper(account_type), 'BROKERAGE') IS TRUE AS is_investment,
       (account_type IN ('CREDITCARD', 'LIABILITY') OR starts_with(upper(account_type), 'LOAN')) IS TRUE
           AS is_liability,
       credit_limit, institution,
       (TIMESTAMP '2001-01-01' + to_seconds(last_download_secs))::DATE AS last_download_date,
       bank_balance, notes
FROM accounts
WHERE deletion_count = 0
