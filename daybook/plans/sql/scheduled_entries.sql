-- uses: book_entities
-- doubles: amount
SELECT txn_id, book_id, (TIMESTAMP '2001-01-01' + to_seconds(entered_secs))::DATE AS next_date,
       accounts.name AS account, currency, payees.name AS payee, amount, note, recurrence_json
FROM txns
JOIN book_entities AS entity USING (book_id, entity_no)
JOIN accounts USING (book_id, account_id)
LEFT JOIN payees USING (book_id, payee_id)
WHERE entity.name = 'SmartCashFlowTransaction' AND txns.deletion_count = 0
