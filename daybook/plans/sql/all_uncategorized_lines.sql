-- uses: counted_lines
SELECT line_id, book_id, txn_date, account, payee, amount, currency, amount_base, note
FROM counted_lines
WHERE in_period AND kind = 'cashflow' AND (category_id IS NULL OR category_leaf = 'Uncategorized')
