-- uses: investment_transactions
SELECT *, fx_rate::VARCHAR::DECIMAL(38, 12) AS exact_rate,
       txn_date BETWEEN DATE '2025-06-15' AND DATE '2026-06-15' AS in_period
FROM investment_transactions
