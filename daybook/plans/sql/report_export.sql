-- uses: lines_in_base
-- doubles: amount amount_base
SELECT unnest(['csv', 'json']) AS file_format, line_id, book_id, txn_date, account, payee, category, amount, currency,
       amount_base, note
FROM lines_in_base
WHERE txn_date BETWEEN DATE '2025-06-15' AND DATE '2026-06-15'
