-- uses: period_expenses
-- doubles: amount amount_base
SELECT line_id, book_id, txn_date, account, payee, category, amount, currency,
       round(line.amount_base) AS amount_base, note
FROM period_expenses AS line
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY line.amount_base NULLS FIRST, line_id) <= 30
