-- uses: period_expenses
SELECT book_id, payee, currency, txn_date, -amount::DECIMAL(38, 4) AS charge, -amount_base AS charge_base,
       row_number() OVER (PARTITION BY book_id, payee, currency ORDER BY txn_date DESC, line_id DESC) = 1 AS is_latest
FROM period_expenses
WHERE payee IS NOT NULL AND amount < 0
