-- uses: lines_in_base
-- The lines that spending and income reports count.
SELECT *, strftime(txn_date, '%Y-%m') AS month, string_split(category, ':')[1] AS top_category,
       txn_date BETWEEN DATE '2025-06-15' AND DATE '2026-06-15' AS in_period
FROM lines_in_base
WHERE NOT is_transfer AND excluded = 0
