-- uses: ledger_transactions
SELECT * FROM ledger_transactions WHERE kind <> 'scheduled'
