-- uses: book_entities ledger_accounts
-- doubles: amount
SELECT txn_id, book_id,
       (TIMESTAMP '2001-01-01' + to_seconds(entered_secs))::DATE AS txn_date,
       (TIMESTAMP '2001-01-01' + to_seconds(posted_secs))::DATE AS posted_date,
       account_id, account, currency, payee_id, payees.name AS payee, amount, note, check_number,
       CASE entity.name WHEN 'CashFlowTransaction' THEN 'cashflow'
                        WHEN 'InvestmentTransaction' THEN 'investment'
                        WHEN 'SmartCashFlowTransaction' THEN 'scheduled'
                        ELSE 'other' END AS kind,
       MAP {0: 'uncleared', 1: 'cleared', 2: 'reconciled'}[reconcile_code] AS status,
       excluded, bank_record_id IS NOT NULL AS downloaded
FROM txns
JOIN ledger_accounts USING (book_id, account_id)
LEFT JOIN payees USING (book_id, payee_id)
LEFT JOIN book_entities AS entity USING (book_id, entity_no)
WHERE txns.deletion_count = 0
