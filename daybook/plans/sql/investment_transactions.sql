-- uses: ledger_transactions live_securities transaction_rates
-- doubles: units amount cost_basis commission
WITH first_categories AS (
    SELECT txn_id, tag.name AS category
    FROM split_lines AS line JOIN ledger_tags AS tag ON tag.tag_id = line.category_id
    WHERE line.deletion_count = 0
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sequence_no NULLS FIRST, line_id) = 1
)
SELECT txn_id, txn.book_id, txn.txn_date, txn.account_id, account, txn.currency,
       security.security_id, security.name AS security, ticker, action_code,
       coalesce(category, MAP {
           -- Investment actions by their stored code.
           2: 'Add Shares', 3: 'Buy', 5: 'Buy to Cover', 6: 'Margin Interest Expense', 10: 'Dividend Income',
           11: 'Interest Income', 17: 'Remove Shares', 19: 'Sell', 21: 'Short Sell', 23: 'Stock Split'
       }[action_code]) AS action,
       units, txn.amount, cost_basis, commission, txn.note, fx_rate
FROM ledger_transactions AS txn
JOIN txns USING (txn_id)
LEFT JOIN first_categories USING (txn_id)
LEFT JOIN transaction_rates USING (txn_id)
LEFT JOIN positions USING (position_id)
LEFT JOIN live_securities AS security ON security.security_id = positions.security_id
WHERE kind = 'investment'
