-- uses: lines_in_base split_tags
-- doubles: amount amount_base
SELECT line_id, book_id, txn_date, account, payee, category, amount, currency, amount_base, tags
FROM lines_in_base JOIN split_tags USING (line_id, book_id)
WHERE contains(lower(tags), 'vacation')
