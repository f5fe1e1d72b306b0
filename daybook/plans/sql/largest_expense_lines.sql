-- uses: period_expenses
-- doubles: amount amount_base
SELECT line_id, book_id, txn_date, account, payee, category, amount, currency, amount_base
FROM period_expenses
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY amount_base NULLS FIRST, line_id) <= 25
