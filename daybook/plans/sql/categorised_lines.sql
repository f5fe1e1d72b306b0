-- uses: posted_transactions category_tree
SELECT line_id, book_id, txn_id, txn_date, account_id, account, currency, payee, txn.kind, category_id,
       tree.full_name AS category, tree.name AS category_leaf, tree.kind AS category_kind,
       line.amount, line.note, transfer_ref IS NOT NULL AS is_transfer, status, excluded
FROM split_lines AS line
JOIN posted_transactions AS txn USING (book_id, txn_id)
LEFT JOIN category_tree AS tree USING (book_id, category_id)
WHERE line.deletion_count = 0
